SELECT * FROM sale_transactions WHERE channel_id = 6
