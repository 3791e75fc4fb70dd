WITH labelled AS (
    SELECT program_id, publisher_id, amount, coalesce(bm, 'Unknown') AS bm, coalesce(sub_bm, 'Unknown') AS sub_bm
    FROM ${last_quarter_values} LEFT JOIN ${business_model_upsert} USING (publisher_id)
)
SELECT (3 - grouping(program_id) - grouping(bm) - grouping(sub_bm))::INT AS level, program_id, bm, sub_bm,
       sum(amount) AS igmb, count(DISTINCT publisher_id) AS publishers
FROM labelled
GROUP BY ROLLUP (program_id, bm, sub_bm)
HAVING count(*) > 0
