WITH totals AS (
    SELECT program_id, publisher_id, company_name, coalesce(COLUMNS('^(sub_)?bm$'), 'Unknown'),
           max(trans_dt) AS end_dt, coalesce(sum(igmb), 0) AS igmb
    FROM ${affiliate_sales} LEFT JOIN publishers USING (publisher_id) LEFT JOIN business_models USING (publisher_id)
    WHERE publisher_id <> -999 AND trans_dt BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY igmb DESC, publisher_id, bm, sub_bm)::INT AS rk
FROM totals
