WITH days AS (SELECT cal_dt, qtr_id, (cal_dt - qtr_beg_dt + 1)::INT AS day_no FROM retail_calendar),
paid AS (
    SELECT program_id, days.*, sum(earning_usd) AS amount
    FROM earnings JOIN days ON cal_dt = trans_dt
    WHERE program_id IS NOT NULL
    GROUP BY ALL
),
shown AS (
    SELECT program_id, unnest(generate_series(DATE '2024-01-01', DATE '2025-05-17', INTERVAL 1 DAY))::DATE AS cal_dt
    FROM (SELECT DISTINCT program_id FROM paid)
)
SELECT shown.program_id, days.*,
       coalesce(sum(amount) FILTER (paid.cal_dt = days.cal_dt), 0) AS spend,
       coalesce(sum(amount) FILTER (paid.qtr_id = days.qtr_id), 0) AS qtd_spend,
       coalesce(sum(amount) FILTER (paid.qtr_id = days.qtr_id - 1), 0) AS prev_qtd_spend
FROM shown
JOIN days USING (cal_dt)
LEFT JOIN paid ON paid.program_id = shown.program_id AND paid.day_no <= days.day_no
GROUP BY ALL
