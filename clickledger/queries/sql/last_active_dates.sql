SELECT program_id, publisher_id, max(trans_dt) AS end_dt FROM performance GROUP BY ALL
