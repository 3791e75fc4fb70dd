WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY publisher_id) AS size
    FROM (SELECT DISTINCT publisher_id, seller_id FROM ${referred_sales})
    QUALIFY size >= 5
)
SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, count(*) AS shared_sellers,
       shared_sellers / (a.size + b.size - shared_sellers) AS similarity
FROM sets AS a JOIN sets AS b ON a.seller_id = b.seller_id AND a.publisher_id < b.publisher_id
GROUP BY a.publisher_id, b.publisher_id, a.size, b.size
HAVING similarity >= 0.5
