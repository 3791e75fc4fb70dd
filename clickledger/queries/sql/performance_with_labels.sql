SELECT performance.*, company_name, bm, sub_bm, label_rows
FROM performance
LEFT JOIN publishers USING (publisher_id)
LEFT JOIN (
    SELECT publisher_id, bm, sub_bm, count(*) AS label_rows FROM ${labels_as_shown} GROUP BY ALL
) USING (publisher_id)
