SELECT trans_dt, program_id, publisher_id,
       coalesce(sum(igmb) FILTER (load_dt <= DATE '2025-05-05'), 0) AS old_igmb,
       coalesce(sum(igmb), 0) AS new_igmb,
       coalesce(sum(earning_usd) FILTER (load_dt <= DATE '2025-05-05'), 0) AS old_spend,
       coalesce(sum(earning_usd), 0) AS new_spend,
       count(click_id) FILTER (load_dt <= DATE '2025-05-05') AS old_clicks,
       count(click_id) AS new_clicks
FROM ${counted_events}
WHERE load_dt <= DATE '2025-05-12'
  AND DATE '2025-05-05' - trans_dt IN ${restated_ages}
  AND DATE '2025-05-12' - trans_dt IN ${restated_ages}
GROUP BY ALL
HAVING old_igmb <> new_igmb OR old_spend <> new_spend OR old_clicks <> new_clicks
