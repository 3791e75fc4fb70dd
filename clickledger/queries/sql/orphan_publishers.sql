SELECT publisher_id,
       count(*) FILTER (source = 'affiliate_clicks') AS click_rows,
       count(*) FILTER (source = 'sale_transactions') AS sale_rows,
       count(*) FILTER (source = 'earnings') AS earning_rows,
       count(*) FILTER (source = 'performance') AS performance_rows,
       (SELECT coalesce(sum(earning_usd), 0) FROM earnings WHERE publisher_id = fact.publisher_id) AS spend,
       min(trans_dt) AS first_dt, max(trans_dt) AS last_dt,
       EXISTS (FROM business_models WHERE publisher_id = fact.publisher_id) AS labelled
FROM ${all_facts} AS fact ANTI JOIN publishers USING (publisher_id)
WHERE publisher_id <> -999
GROUP BY publisher_id
