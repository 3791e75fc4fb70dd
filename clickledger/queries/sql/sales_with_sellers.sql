SELECT sale.*, site_id, designation_id FROM sale_transactions AS sale LEFT JOIN sellers ON seller_id = user_id
