SELECT trans_id, item_id, device_type_id, if(device_type_id IN (2, 3), 'mobile', 'desktop') AS device
FROM sale_transactions
