SELECT retail_week_beg_dt, program_id,
       count(*) FILTER (NOT b2c) AS sale_rows, coalesce(sum(amount) FILTER (NOT b2c), 0) AS igmb,
       count(*) FILTER (b2c) AS b2c_rows, coalesce(sum(amount) FILTER (b2c), 0) AS b2c_igmb,
       if(igmb > 0, b2c_igmb::DOUBLE / igmb, NULL) AS b2c_share
FROM (
    SELECT trans_dt, program_id, igmb AS amount, false AS b2c FROM ${affiliate_sales}
    UNION ALL
    SELECT trans_dt, program_id, igmb, true FROM ${stream_b2c_sales}
)
JOIN retail_calendar ON cal_dt = trans_dt
GROUP BY retail_week_beg_dt, program_id
