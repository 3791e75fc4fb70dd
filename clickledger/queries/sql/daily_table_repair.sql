WITH taken AS (
    SELECT *, load_dt <= DATE '2025-04-21' OR DATE '2025-05-12' - trans_dt IN ${restated_ages} AS was_stored
    FROM ${counted_events}
    WHERE trans_dt IS NOT NULL AND load_dt <= DATE '2025-05-12'
),
per_key AS (
    SELECT trans_dt,
           coalesce(sum(igmb) FILTER (was_stored), 0) AS old_igmb, coalesce(sum(igmb), 0) AS new_igmb,
           coalesce(sum(earning_usd) FILTER (was_stored), 0) AS old_spend, coalesce(sum(earning_usd), 0) AS new_spend,
           count(click_id) FILTER (was_stored) AS old_clicks, count(click_id) AS new_clicks
    FROM taken
    GROUP BY trans_dt, program_id, publisher_id
)
SELECT trans_dt,
       count(*) FILTER (old_igmb <> new_igmb OR old_spend <> new_spend OR old_clicks <> new_clicks) AS wrong_keys,
       sum(COLUMNS('_(igmb|spend)$')), sum(COLUMNS('_clicks$'))::BIGINT
FROM per_key
GROUP BY trans_dt
