SELECT program_id, publisher_id, trans_dt, sum(igmb) AS igmb, sum(irev) AS irev,
       count(DISTINCT trans_id || ':' || item_id) AS trans
FROM ${business_sales}
WHERE channel_id = 6 AND DATE '2025-05-12' - trans_dt IN ${restated_ages}
GROUP BY ALL
