SELECT *,
       CASE WHEN load_dt <= DATE '2025-04-28' THEN DATE '2025-04-28'
            WHEN load_dt <= DATE '2025-05-05' THEN DATE '2025-05-05'
            ELSE DATE '2025-05-12' END AS batch_dt
FROM earnings
WHERE load_dt <= DATE '2025-05-12'
