WITH credits AS (
    SELECT *, first(publisher_id) OVER (PARTITION BY sale_key ORDER BY load_dt, publisher_id) AS first_publisher_id
    FROM ${keyed_sales}
    WHERE sale_key IS NOT NULL AND publisher_id <> -999
)
SELECT trans_id, item_id, count(DISTINCT publisher_id) AS publishers, count(*) AS sale_rows, first_publisher_id,
       coalesce(sum(igmb), 0) AS igmb,
       coalesce(sum(igmb) FILTER (publisher_id <> first_publisher_id), 0) AS other_igmb
FROM credits
GROUP BY ALL
HAVING count(DISTINCT publisher_id) >= 2
