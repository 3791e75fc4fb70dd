SELECT * FROM earnings WHERE trans_dt >= DATE '2025-05-12' - 10
