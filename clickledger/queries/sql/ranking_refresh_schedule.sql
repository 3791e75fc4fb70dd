WITH RECURSIVE
probes AS (
    SELECT as_of,
           (SELECT max(trans_dt) FROM performance WHERE load_dt <= as_of AND trans_dt >= as_of - 10) AS latest_dt
    FROM (SELECT unnest(generate_series(DATE '2025-03-31', DATE '2025-04-28', INTERVAL 7 DAY))::DATE AS as_of)
),
lookups AS (
    SELECT as_of, max(previous.qtr_beg_dt) AS qtr_beg_dt, max(previous.qtr_end_dt) AS qtr_end_dt,
           max(next_day.retail_week_beg_dt) + 6 AS new_due_dt
    FROM probes
    JOIN retail_calendar AS latest ON latest.cal_dt = latest_dt
    JOIN retail_calendar AS next_day ON next_day.cal_dt = latest_dt + 1
    JOIN retail_calendar AS previous ON previous.qtr_id = latest.qtr_id - 1
    GROUP BY ALL
),
rebuilds AS (
    SELECT as_of, qtr_end_dt, new_due_dt, max(trans_dt) AS new_end_dt, count(DISTINCT publisher_id) AS new_publishers
    FROM lookups
    LEFT JOIN ${attributed_performance} ON load_dt <= as_of AND trans_dt BETWEEN qtr_beg_dt AND qtr_end_dt
    GROUP BY ALL
),
runs(as_of, latest_dt, outcome, due_dt, end_dt, publishers) AS (
    SELECT DATE '2025-03-31' - 7, NULL::DATE, 'start', NULL::DATE, NULL::DATE, 0::BIGINT
    UNION ALL
    SELECT probes.as_of, probes.latest_dt,
           CASE WHEN new_due_dt IS NULL OR probes.latest_dt < due_dt THEN 'not_due'
                WHEN end_dt >= qtr_end_dt THEN 'kept'
                ELSE 'rebuilt' END AS decision,
           if(decision = 'not_due', due_dt, new_due_dt),
           if(decision = 'rebuilt', new_end_dt, end_dt),
           if(decision = 'rebuilt', new_publishers, publishers)
    FROM runs JOIN probes ON probes.as_of = runs.as_of + 7 LEFT JOIN rebuilds ON rebuilds.as_of = probes.as_of
)
SELECT * FROM runs WHERE outcome <> 'start'
