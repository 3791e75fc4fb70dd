SELECT source, max_dt, (DATE '2025-03-17' - max_dt)::INT AS lag_days, coalesce(lag_days <= 2, false) AS fresh
FROM unnest(['sale_transactions', 'earnings', 'affiliate_clicks', 'performance']) AS sources(source)
LEFT JOIN (
    SELECT source, max(trans_dt) AS max_dt
    FROM ${all_facts}
    WHERE load_dt <= DATE '2025-03-17' AND trans_dt >= DATE '2025-03-17' - 10
    GROUP BY ALL
) USING (source)
