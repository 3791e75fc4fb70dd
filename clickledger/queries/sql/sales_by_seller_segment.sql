WITH graded AS (
    SELECT *,
           (SELECT segment_cd FROM seller_segments
            WHERE seller_id = sale.seller_id AND trans_dt BETWEEN beg_dt AND end_dt
              AND group_cd BETWEEN 36 AND 41 AND segment_cd IS NOT NULL
            ORDER BY beg_dt DESC, segment_cd
            LIMIT 1) AS segment_cd
    FROM ${affiliate_sales} AS sale
)
SELECT qtr_id, program_id, segment_cd, count(*) AS sale_rows, count(DISTINCT seller_id) AS sellers,
       coalesce(sum(igmb), 0) AS igmb, coalesce(sum(irev), 0) AS irev
FROM graded JOIN retail_calendar ON cal_dt = trans_dt
GROUP BY ALL
