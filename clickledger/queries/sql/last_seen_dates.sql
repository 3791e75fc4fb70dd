SELECT publisher_id, coalesce(click_dt, sale_dt) AS seen_dt
FROM (SELECT publisher_id, max(click_dt) AS click_dt FROM affiliate_clicks GROUP BY ALL)
FULL JOIN (SELECT publisher_id, max(trans_dt) AS sale_dt FROM sale_transactions GROUP BY ALL) USING (publisher_id)
