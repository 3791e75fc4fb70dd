-- Affiliate sales, earnings and accepted clicks in one list; measures of the other sources are null.
SELECT trans_dt, program_id, publisher_id, load_dt, sale_key, mobile, igmb, irev FROM ${keyed_sales}
UNION ALL BY NAME
SELECT * FROM earnings
UNION ALL BY NAME
SELECT click_dt AS trans_dt, program_id, publisher_id, load_dt, click_id FROM affiliate_clicks WHERE reason_cd = 0
