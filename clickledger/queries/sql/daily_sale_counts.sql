SELECT trans_dt, program_id, publisher_id, count(DISTINCT sale_key) AS trans FROM ${keyed_sales} GROUP BY ALL
