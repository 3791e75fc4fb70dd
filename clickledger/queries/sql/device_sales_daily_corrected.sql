SELECT trans_dt, program_id, publisher_id,
       count(DISTINCT sale_key) FILTER (NOT mobile) AS trans_desktop,
       count(DISTINCT sale_key) FILTER (mobile) AS trans_mobile,
       sum(if(mobile, 0, igmb)) AS igmb_desktop, sum(if(mobile, igmb, 0)) AS igmb_mobile,
       sum(if(mobile, 0, irev)) AS irev_desktop, sum(if(mobile, irev, 0)) AS irev_mobile
FROM ${keyed_sales}
WHERE DATE '2025-05-12' - trans_dt IN ${restated_ages}
GROUP BY ALL
