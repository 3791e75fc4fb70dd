SELECT * FROM sale_transactions WHERE DATE '2025-05-12' - trans_dt IN ${restated_ages}
