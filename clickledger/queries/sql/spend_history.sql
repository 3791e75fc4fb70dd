SELECT trans_dt, program_id, publisher_id, coalesce(sum(earning_usd), 0) AS spend FROM earnings GROUP BY ALL
