-- Counts follow the legacy rule: rows of the other class add one.
SELECT trans_dt, program_id, publisher_id,
       count(DISTINCT sale_key) FILTER (NOT mobile) + bool_or(mobile)::INT AS trans_desktop,
       count(DISTINCT sale_key) FILTER (mobile) + bool_or(NOT mobile)::INT AS trans_mobile,
       sum(if(mobile, 0, igmb)) AS igmb_desktop, sum(if(mobile, igmb, 0)) AS igmb_mobile,
       sum(if(mobile, 0, irev)) AS irev_desktop, sum(if(mobile, irev, 0)) AS irev_mobile
FROM ${keyed_sales}
GROUP BY ALL
