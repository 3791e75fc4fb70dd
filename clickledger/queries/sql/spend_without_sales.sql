WITH paid AS (
    SELECT *,
           (SELECT max(trans_dt) FROM ${affiliate_sales}
            WHERE program_id = day.program_id AND publisher_id = day.publisher_id AND trans_dt <= day.trans_dt
           ) AS last_sale_dt
    FROM ${spend_history} AS day
    WHERE spend > 0 AND trans_dt IS NOT NULL AND program_id IS NOT NULL AND publisher_id <> -999
)
SELECT *, (trans_dt - last_sale_dt)::INT AS idle_days FROM paid WHERE idle_days IS NULL OR idle_days >= 28
