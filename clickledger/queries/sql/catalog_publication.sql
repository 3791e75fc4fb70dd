WITH runs AS (SELECT unnest([DATE '2025-03-31', DATE '2025-04-07']) AS run_dt),
restated AS (
    SELECT reading.run_dt AS as_of, runs.run_dt - age::INT AS trans_dt, max(runs.run_dt) AS run_dt
    FROM runs AS reading JOIN runs ON runs.run_dt <= reading.run_dt, ${restated_ages}
    GROUP BY 1, 2
)
SELECT as_of, trans_dt, program_id, count(DISTINCT publisher_id) AS publishers, coalesce(sum(igmb), 0) AS igmb,
       coalesce(sum(earning_usd), 0) AS spend, count(click_id) AS click_all
FROM ${counted_events} JOIN restated USING (trans_dt)
WHERE load_dt <= run_dt
GROUP BY ALL
