WITH sales AS (
    SELECT * FROM ${affiliate_sales} WHERE trans_dt <= DATE '2025-05-12' AND load_dt <= DATE '2025-05-12'
),
runs AS (
    SELECT * FROM (
        SELECT trans_dt, trans_dt + unnest((SELECT list(age::INT) FROM ${restated_ages})) AS run_dt
        FROM (SELECT DISTINCT trans_dt FROM sales)
    )
    WHERE isodow(run_dt) = 1
),
schedule AS (
    SELECT trans_dt,
           max(run_dt) FILTER (run_dt <= DATE '2025-05-12') AS last_run_dt,
           min(run_dt) FILTER (run_dt > DATE '2025-05-12') AS next_run_dt
    FROM runs
    GROUP BY ALL
)
SELECT trans_dt, program_id, count(*) AS waiting_rows, coalesce(sum(igmb), 0) AS waiting_igmb, last_run_dt, next_run_dt
FROM sales JOIN schedule USING (trans_dt)
WHERE NOT EXISTS (FROM runs WHERE runs.trans_dt = sales.trans_dt AND run_dt BETWEEN load_dt AND DATE '2025-05-12')
GROUP BY ALL
