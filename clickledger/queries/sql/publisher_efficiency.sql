WITH sums AS (
    SELECT qtr_id, program_id, publisher_id, count(click_id) AS click_all, count(DISTINCT sale_key) AS trans,
           coalesce(sum(earning_usd), 0) AS spend, coalesce(sum(irev), 0) AS irev
    FROM (
        FROM ${keyed_sales} UNION ALL BY NAME FROM earnings UNION ALL BY NAME FROM ${valid_clicks} AS clicks(trans_dt)
    )
    JOIN retail_calendar ON cal_dt = trans_dt
    GROUP BY ALL
)
SELECT *,
       if(click_all > 0, trans / click_all, NULL) AS conversion,
       if(click_all > 0, spend::DOUBLE / click_all, NULL) AS cost_per_click,
       if(spend > 0, irev::DOUBLE / spend, NULL) AS return_on_spend
FROM sums
