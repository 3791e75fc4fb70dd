WITH seen AS (
    SELECT trans_dt, program_id, (DATE '2025-05-12' - trans_dt)::INT AS age_days, load_dt - trans_dt AS lag_days
    FROM ${affiliate_sales}
    WHERE load_dt <= DATE '2025-05-12' AND load_dt - trans_dt <= 40
),
recent AS (
    SELECT trans_dt, program_id, age_days, count(*) AS seen_rows,
           (SELECT avg((lag_days <= day.age_days)::INT) FROM seen WHERE age_days > 40) AS completeness
    FROM seen AS day
    WHERE age_days BETWEEN 0 AND 40
    GROUP BY trans_dt, program_id, age_days
)
SELECT *, seen_rows / nullif(completeness, 0) AS expected_rows FROM recent
