WITH leaders AS (
    SELECT program_id, publisher_id,
           row_number() OVER (PARTITION BY program_id ORDER BY sum(amount) DESC, publisher_id)::INT AS rk
    FROM ${last_quarter_values}
    WHERE program_id IS NOT NULL
    GROUP BY program_id, publisher_id
    QUALIFY rk <= 125
),
weeks AS (
    SELECT *, unnest(generate_series(DATE '2025-04-06', DATE '2025-05-04', INTERVAL 7 DAY))::DATE AS week_beg_dt
    FROM leaders LEFT JOIN publishers USING (publisher_id)
)
SELECT weeks.program_id, weeks.publisher_id, week_beg_dt, rk, company_name,
       count(click_id) AS click_all, coalesce(sum(earning_usd), 0) AS spend, count(DISTINCT sale_key) AS trans,
       coalesce(sum(igmb), 0) AS igmb, coalesce(sum(irev), 0) AS irev
FROM weeks
LEFT JOIN ${counted_events} AS event
  ON event.program_id = weeks.program_id AND event.publisher_id = weeks.publisher_id
 AND trans_dt BETWEEN week_beg_dt AND week_beg_dt + 6
GROUP BY ALL
