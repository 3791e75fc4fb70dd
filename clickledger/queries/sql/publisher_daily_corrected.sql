SELECT * FROM ${stream_publisher_daily} WHERE DATE '2025-05-12' - trans_dt IN ${restated_ages}
