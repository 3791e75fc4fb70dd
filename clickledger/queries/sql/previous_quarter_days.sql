SELECT previous.*
FROM retail_calendar AS latest JOIN retail_calendar AS previous ON previous.qtr_id = latest.qtr_id - 1
WHERE latest.cal_dt = ${latest_performance_date}
