WITH totals AS (
    SELECT program_id, publisher_id, company_name, coalesce(COLUMNS('^(sub_)?bm$'), 'Unknown'),
           max(trans_dt) AS end_dt, sum(amount) AS igmb
    FROM ${last_quarter_values} LEFT JOIN publishers USING (publisher_id) LEFT JOIN business_models USING (publisher_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY igmb DESC, publisher_id, bm, sub_bm)::INT AS rk
FROM totals
