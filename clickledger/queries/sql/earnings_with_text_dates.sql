SELECT * REPLACE (strftime(trans_dt, '%Y-%m-%d') AS trans_dt, strftime(load_dt, '%Y-%m-%d') AS load_dt) FROM earnings
