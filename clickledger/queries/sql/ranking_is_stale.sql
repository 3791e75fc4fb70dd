SELECT max(trans_dt) AS end_dt,
       coalesce(end_dt IS NULL OR end_dt < (SELECT qtr_end_dt FROM ${previous_quarter}), false) AS stale
FROM ${attributed_performance}
WHERE trans_dt BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
