WITH clicks AS (
    SELECT publisher_id, click_dt,
           date_trunc('month', min(click_dt) OVER (PARTITION BY publisher_id))::DATE AS cohort_dt
    FROM ${valid_clicks} JOIN retail_calendar ON cal_dt = click_dt
    WHERE publisher_id <> -999
),
cohorts AS (SELECT cohort_dt, count(DISTINCT publisher_id) AS cohort_size FROM clicks GROUP BY ALL)
SELECT cohort_dt, date_diff('month', cohort_dt, click_dt)::INT AS month_no, count(DISTINCT publisher_id) AS active,
       cohort_size, active / cohort_size AS retention, count(*) AS click_all
FROM clicks JOIN cohorts USING (cohort_dt)
GROUP BY cohort_dt, month_no, cohort_size
