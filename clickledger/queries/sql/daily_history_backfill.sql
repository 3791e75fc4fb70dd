-- Null keys never match in a join, which leaves each source its own row for them.
SELECT DISTINCT trans_dt, program_id, publisher_id, coalesce(COLUMNS('^trans_.*[pe]$|^igmb_|^spend$|^click_all$'), 0),
       coalesce(sales.igmb_desktop, 0) AS irev_desktop, coalesce(sales.igmb_mobile, 0) AS irev_mobile
FROM ${device_sales_history} AS sales
FULL JOIN ${spend_history} USING (trans_dt, program_id, publisher_id)
FULL JOIN ${click_history} AS clicks(trans_dt) USING (trans_dt, program_id, publisher_id)
WHERE trans_dt IS NOT NULL
