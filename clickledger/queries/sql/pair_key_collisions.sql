SELECT trans_dt, program_id, publisher_id, concat(trans_id, item_id) AS joined_key,
       count(DISTINCT sale_key) AS pairs, count(*) AS sale_rows, coalesce(sum(igmb), 0) AS igmb
FROM ${keyed_sales}
WHERE sale_key IS NOT NULL
GROUP BY ALL
HAVING pairs >= 2
