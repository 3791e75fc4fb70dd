SELECT trans_dt, program_id, publisher_id,
       count(DISTINCT sale_key) FILTER (NOT mobile) AS trans_desktop,
       count(DISTINCT sale_key) FILTER (mobile) AS trans_mobile,
       coalesce(sum(igmb) FILTER (NOT mobile), 0) AS igmb_desktop,
       coalesce(sum(igmb) FILTER (mobile), 0) AS igmb_mobile,
       coalesce(sum(earning_usd), 0) AS spend,
       count(click_id) AS click_all,
       coalesce(sum(irev) FILTER (NOT mobile), 0) AS irev_desktop,
       coalesce(sum(irev) FILTER (mobile), 0) AS irev_mobile
FROM ${counted_events}
WHERE trans_dt IS NOT NULL
GROUP BY ALL
