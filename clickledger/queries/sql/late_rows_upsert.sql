SELECT trans_dt, program_id, publisher_id, coalesce(sum(earning_usd), 0) AS spend, count(*) AS earning_rows,
       CASE WHEN min(load_dt) > DATE '2025-05-05' THEN 'inserted'
            WHEN max(load_dt) > DATE '2025-05-05' THEN 'updated'
            ELSE 'kept' END AS action
FROM earnings
WHERE load_dt <= DATE '2025-05-12'
GROUP BY ALL
