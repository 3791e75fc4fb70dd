SELECT trans_dt, program_id, publisher_id, trans_id, item_id, seller_id, igmb, irev, site_id, basis
FROM ${business_sales}
WHERE channel_id = 6 AND trans_dt IS NOT NULL
