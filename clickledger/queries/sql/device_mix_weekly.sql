SELECT market, retail_week_beg_dt,
       count(DISTINCT sale_key) FILTER (NOT mobile) AS trans_desktop,
       count(DISTINCT sale_key) FILTER (mobile) AS trans_mobile,
       trans_desktop + trans_mobile - count(DISTINCT sale_key) AS trans_both,
       coalesce(sum(igmb) FILTER (NOT mobile), 0) AS igmb_desktop,
       coalesce(sum(igmb) FILTER (mobile), 0) AS igmb_mobile,
       if(sum(igmb) > 0, igmb_mobile::DOUBLE / sum(igmb), NULL) AS mobile_share
FROM ${keyed_sales} JOIN retail_calendar ON cal_dt = trans_dt JOIN ${market_programs} USING (program_id)
GROUP BY market, retail_week_beg_dt
