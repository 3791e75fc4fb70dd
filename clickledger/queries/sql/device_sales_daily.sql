SELECT * FROM ${device_sales_history} WHERE DATE '2025-05-12' - trans_dt IN ${restated_ages}
