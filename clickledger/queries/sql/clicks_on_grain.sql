SELECT click_dt AS trans_dt, program_id, publisher_id, click_id FROM affiliate_clicks
