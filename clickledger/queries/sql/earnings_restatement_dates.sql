SELECT *, trans_dt + 375 AS open_until_dt, load_dt - 375 AS oldest_open_dt FROM earnings
