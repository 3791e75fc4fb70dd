SELECT trans_dt, program_id, publisher_id, coalesce(COLUMNS('_desktop$|_mobile$|^spend$'), 0)
FROM (SELECT * REPLACE (igmb_desktop AS irev_desktop, igmb_mobile AS irev_mobile) FROM ${device_sales_daily})
FULL JOIN ${spend_daily} USING (trans_dt, program_id, publisher_id)
