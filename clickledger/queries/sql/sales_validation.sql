SELECT load_dt,
       CASE WHEN cal_dt IS NULL THEN 'bad_date'
            WHEN program_id IS NULL THEN 'no_program'
            WHEN publishers.publisher_id IS NULL AND sale.publisher_id IS DISTINCT FROM -999 THEN 'bad_publisher'
            WHEN site_id IS NULL THEN 'bad_seller'
            WHEN trans_id IS NULL OR item_id IS NULL THEN 'no_sale_id'
            WHEN igmb IS NULL OR irev IS NULL THEN 'no_amount'
            ELSE 'ok' END AS verdict,
       count(*) AS sale_rows, coalesce(sum(igmb), 0) AS igmb
FROM sale_transactions AS sale
LEFT JOIN retail_calendar ON cal_dt = trans_dt
LEFT JOIN publishers ON publishers.publisher_id = sale.publisher_id
LEFT JOIN sellers ON user_id = seller_id
GROUP BY ALL
