WITH sales AS (
    SELECT trans_dt, program_id, publisher_id, count(*) AS sale_rows, coalesce(sum(igmb), 0) AS igmb
    FROM ${affiliate_sales}
    WHERE trans_dt IS NOT NULL AND program_id IS NOT NULL AND publisher_id <> -999
    GROUP BY ALL
)
SELECT sales.*, coalesce(sum(click_all), 0)::BIGINT AS recent_clicks, max(click_dt) AS last_click_dt
FROM sales
LEFT JOIN ${click_history} AS clicks
  ON clicks.program_id = sales.program_id AND clicks.publisher_id = sales.publisher_id
 AND click_dt BETWEEN trans_dt - 6 AND trans_dt AND click_all > 0
GROUP BY ALL
