WITH grades AS (SELECT * FROM ${business_grades} WHERE seller_id IS NOT NULL AND beg_dt <= end_dt),
turns AS (SELECT seller_id, beg_dt AS from_dt FROM grades UNION SELECT seller_id, end_dt + 1 FROM grades),
depths AS (
    SELECT seller_id, from_dt,
           count(*) FILTER (from_dt BETWEEN beg_dt AND end_dt) AS depth,
           count(*) FILTER (from_dt - 1 BETWEEN beg_dt AND end_dt) AS depth_before
    FROM turns JOIN grades USING (seller_id)
    GROUP BY ALL
),
runs AS (
    SELECT seller_id, from_dt, lead(from_dt) OVER (PARTITION BY seller_id ORDER BY from_dt) - 1 AS to_dt, depth
    FROM depths
    WHERE depth <> depth_before
)
SELECT runs.*, count(trans_dt) AS sale_rows, coalesce(sum(igmb), 0) AS igmb
FROM runs
LEFT JOIN ${affiliate_sales} AS sale ON sale.seller_id = runs.seller_id AND trans_dt BETWEEN from_dt AND to_dt
WHERE depth >= 2
GROUP BY ALL
