SELECT trans_id, item_id, trans_id || ':' || item_id AS sale_key FROM sale_transactions
