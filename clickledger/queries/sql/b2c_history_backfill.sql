SELECT program_id, publisher_id, trans_dt,
       sum(igmb::DECIMAL(28, 2) * greatest(matches, 1)) AS igmb,
       sum(irev::DECIMAL(28, 2) * greatest(matches, 1)) AS irev,
       count(DISTINCT trans_id || ':' || item_id) AS trans
FROM ${business_sales}
WHERE channel_id = 6 AND trans_dt IS NOT NULL
GROUP BY ALL
