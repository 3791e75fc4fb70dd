SELECT * FROM affiliate_clicks WHERE reason_cd = 0 AND click_id IS NOT NULL
