WITH owned AS (
    SELECT trans_id, item_id, igmb, load_dt,
           first_value(program_id) OVER sale AS program_id, first_value(publisher_id) OVER sale AS publisher_id
    FROM ${affiliate_sales}
    WHERE trans_id IS NOT NULL AND item_id IS NOT NULL AND igmb <> 0
    WINDOW sale AS (
        PARTITION BY trans_id, item_id ORDER BY igmb < 0, load_dt, program_id NULLS LAST, publisher_id NULLS LAST
    )
),
per_sale AS (
    SELECT program_id, publisher_id, sum(igmb) FILTER (igmb > 0) AS bought, -sum(igmb) FILTER (igmb < 0) AS returned,
           min(load_dt) FILTER (igmb < 0) - min(load_dt) FILTER (igmb > 0) AS waited
    FROM owned
    GROUP BY program_id, publisher_id, trans_id, item_id
)
SELECT program_id, publisher_id, count(bought) AS sales, count(waited) AS refunded_sales,
       count(*) - count(bought) AS orphan_sales, coalesce(sum(bought), 0) AS gross_igmb,
       coalesce(sum(returned) FILTER (bought IS NOT NULL), 0) AS refunded_igmb,
       coalesce(sum(returned) FILTER (bought IS NULL), 0) AS orphan_igmb,
       refunded_igmb / nullif(gross_igmb, 0) AS refund_rate, avg(waited) AS refund_days
FROM per_sale
GROUP BY program_id, publisher_id
