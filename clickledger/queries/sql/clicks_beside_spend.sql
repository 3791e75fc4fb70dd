SELECT trans_dt, program_id, publisher_id, coalesce(spend, 0) AS spend, coalesce(click_all, 0) AS click_all
FROM ${spend_daily}
FULL JOIN ${clicks_daily} AS clicks(trans_dt) USING (trans_dt, program_id, publisher_id)
