SELECT trans_dt, program_id, publisher_id,
       coalesce(sum(igmb) FILTER (NOT mobile), 0) AS igmb_desktop,
       coalesce(sum(igmb) FILTER (mobile), 0) AS igmb_mobile,
       coalesce(sum(earning_usd), 0) AS spend, count(click_id) AS click_all
FROM ${counted_events} JOIN ${last_restatements} USING (trans_dt)
WHERE load_dt <= run_dt
GROUP BY ALL
