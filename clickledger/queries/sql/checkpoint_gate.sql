SELECT max_dt, DATE '2025-05-10' AS due_dt, coalesce(max_dt >= due_dt, false) AS due
FROM ${latest_loaded_performance_date}
