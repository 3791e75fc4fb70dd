SELECT click_dt, program_id, publisher_id, count(DISTINCT click_id) AS unique_clicks
FROM ${valid_clicks}
WHERE click_dt IS NOT NULL
GROUP BY ALL
