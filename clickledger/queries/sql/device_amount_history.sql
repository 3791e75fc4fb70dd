SELECT * EXCLUDE (trans_desktop, trans_mobile) FROM ${device_sales_history}
