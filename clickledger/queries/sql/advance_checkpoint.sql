SELECT retail_week_beg_dt + 6 AS due_dt
FROM retail_calendar JOIN ${latest_loaded_performance_date} ON cal_dt = max_dt + 1
