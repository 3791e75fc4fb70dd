SELECT * FROM sale_transactions
