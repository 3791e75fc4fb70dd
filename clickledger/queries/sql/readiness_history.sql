WITH mondays AS (
    SELECT unnest(generate_series(DATE '2024-01-08', DATE '2025-06-02', INTERVAL 7 DAY))::DATE AS as_of
),
latest AS (
    SELECT as_of,
           max(trans_dt) FILTER (source = 'sale_transactions') AS sales_dt,
           max(trans_dt) FILTER (source = 'earnings') AS earnings_dt,
           max(trans_dt) FILTER (source = 'affiliate_clicks') AS clicks_dt
    FROM mondays LEFT JOIN ${all_facts} ON load_dt <= as_of AND trans_dt >= as_of - 10
    GROUP BY ALL
)
SELECT *,
       coalesce(sales_dt >= as_of - 2 OR earnings_dt >= as_of - 2 OR clicks_dt >= as_of - 2, false) AS ready,
       coalesce(sales_dt >= as_of - 2 AND earnings_dt >= as_of - 2 AND clicks_dt >= as_of - 2, false) AS ready_strict
FROM latest
