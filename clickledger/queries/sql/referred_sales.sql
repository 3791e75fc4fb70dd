SELECT * FROM ${keyed_sales} WHERE seller_id IS NOT NULL AND publisher_id <> -999
