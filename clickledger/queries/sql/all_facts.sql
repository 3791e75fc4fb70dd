-- The rows of all four fact tables, with the columns that they share.
SELECT 'sale_transactions' AS source, trans_dt, program_id, publisher_id, load_dt FROM sale_transactions
UNION ALL SELECT 'earnings', trans_dt, program_id, publisher_id, load_dt FROM earnings
UNION ALL SELECT 'affiliate_clicks', click_dt, program_id, publisher_id, load_dt FROM affiliate_clicks
UNION ALL SELECT 'performance', trans_dt, program_id, publisher_id, load_dt FROM performance
