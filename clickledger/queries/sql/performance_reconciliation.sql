SELECT qtr_id, program_id, publisher_id, sum(fed) AS feed_igmb, sum(sold) AS sales_igmb,
       coalesce(feed_igmb, 0) - coalesce(sales_igmb, 0) AS gap,
       CASE WHEN count(sold) = 0 THEN 'feed_only' WHEN count(fed) = 0 THEN 'sales_only'
            WHEN gap = 0 THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT *, igmb_desktop + igmb_mobile AS fed FROM ${zero_filled_performance}
    UNION ALL BY NAME
    SELECT *, coalesce(igmb, 0) AS sold FROM ${affiliate_sales}
)
JOIN retail_calendar ON cal_dt = trans_dt
GROUP BY qtr_id, program_id, publisher_id
