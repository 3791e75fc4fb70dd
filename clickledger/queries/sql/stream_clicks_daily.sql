SELECT click_dt, program_id,
       count(click_id) FILTER (reason_cd = 0) AS click_all,
       count(*) FILTER (reason_cd IS DISTINCT FROM 0) AS rejected_rows,
       count(*) FILTER (reason_cd = 0 AND click_id IS NULL) AS no_id_rows,
       count(click_id) FILTER (reason_cd = 0 AND coalesce(publisher_id, -999) = -999) AS unattributed
FROM affiliate_clicks
WHERE click_dt IS NOT NULL
GROUP BY ALL
