SELECT click_dt, program_id, publisher_id, count(click_id) AS click_all
FROM affiliate_clicks
WHERE reason_cd = 0
GROUP BY ALL
