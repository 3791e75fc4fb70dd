WITH lags AS (
    SELECT source, (load_dt - trans_dt)::INT AS lag_days, count(*) AS lag_rows
    FROM ${all_facts}
    WHERE trans_dt IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(lag_rows) OVER (PARTITION BY source ORDER BY lag_days)::BIGINT AS arrived_rows,
       arrived_rows / sum(lag_rows) OVER (PARTITION BY source) AS arrived_share
FROM lags
