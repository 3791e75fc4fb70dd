-- For each date that the runs of 2025-05-05 and 2025-05-12 store, the later run that covers it.
SELECT run_dt - age::INT AS trans_dt, max(run_dt) AS run_dt
FROM (SELECT age, unnest([DATE '2025-05-05', DATE '2025-05-12']) AS run_dt FROM ${restated_ages})
GROUP BY ALL
