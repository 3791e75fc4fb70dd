WITH totals AS (
    SELECT publisher_id, seller_id, coalesce(sum(igmb), 0) AS igmb, count(DISTINCT sale_key) AS trans
    FROM ${referred_sales}
    GROUP BY ALL
)
SELECT publisher_id, row_number() OVER (PARTITION BY publisher_id ORDER BY igmb DESC, seller_id)::INT AS rk,
       seller_id, igmb, trans,
       if(sum(igmb) OVER publisher > 0, igmb::DOUBLE / sum(igmb) OVER publisher, NULL) AS igmb_share
FROM totals
WINDOW publisher AS (PARTITION BY publisher_id)
QUALIFY rk <= 3
