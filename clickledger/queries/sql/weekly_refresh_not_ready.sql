WITH windows AS (SELECT age, unnest([DATE '2025-04-14', DATE '2025-04-21']) AS run_dt FROM ${restated_ages}),
runs AS (
    SELECT DISTINCT run_dt AS as_of,
           EXISTS (FROM ${all_facts}
                   WHERE source <> 'performance' AND load_dt <= run_dt AND trans_dt >= run_dt - 2) AS ready
    FROM windows
),
restated AS (
    SELECT as_of, run_dt - age::INT AS trans_dt, max(run_dt) AS run_dt
    FROM runs JOIN windows ON run_dt <= as_of
    GROUP BY ALL
),
stored AS (SELECT * FROM ${counted_events} JOIN restated USING (trans_dt) WHERE load_dt <= run_dt),
extracted AS (
    SELECT run.as_of, igmb, earning_usd, click_id
    FROM (SELECT as_of, max(as_of) FILTER (ready) OVER (ORDER BY as_of) AS published FROM runs) AS run
    JOIN stored ON stored.as_of = published
    JOIN ${market_programs} USING (program_id)
)
SELECT as_of, ready, coalesce(COLUMNS('^stored_|^extract_'), 0)
FROM runs
LEFT JOIN (
    SELECT as_of, sum(igmb) AS stored_igmb, sum(earning_usd) AS stored_spend, count(click_id) AS stored_clicks
    FROM stored GROUP BY ALL
) USING (as_of)
LEFT JOIN (
    SELECT as_of, sum(igmb) AS extract_igmb, sum(earning_usd) AS extract_spend, count(click_id) AS extract_clicks
    FROM extracted GROUP BY ALL
) USING (as_of)
