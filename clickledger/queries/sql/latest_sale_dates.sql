SELECT max(trans_dt) AS trans_dt, max(load_dt) AS load_dt FROM sale_transactions
