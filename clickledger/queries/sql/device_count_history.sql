SELECT trans_dt, program_id, publisher_id, trans_desktop, trans_mobile FROM ${device_sales_history}
