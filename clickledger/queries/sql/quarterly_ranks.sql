SELECT qtr_id, program_id,
       row_number() OVER (PARTITION BY qtr_id, program_id ORDER BY sum(amount) DESC, publisher_id)::INT AS rk,
       publisher_id, sum(amount) AS igmb, max(trans_dt) AS end_dt
FROM ${rankable_values} JOIN retail_calendar ON cal_dt = trans_dt
GROUP BY qtr_id, program_id, publisher_id
