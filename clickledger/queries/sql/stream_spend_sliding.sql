SELECT publisher_id, window_beg_dt, window_beg_dt + 27 AS window_end_dt, coalesce(sum(earning_usd), 0) AS spend,
       coalesce(sum(earning_usd) FILTER (earning_usd < 0), 0) AS reversals, count(*) AS earning_rows
FROM (SELECT *, trans_dt - unnest(range(28))::INT AS window_beg_dt FROM earnings WHERE publisher_id <> -999)
WHERE isodow(window_beg_dt) = 7
GROUP BY ALL
