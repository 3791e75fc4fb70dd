WITH run AS (
    SELECT max(previous.qtr_beg_dt) AS qtr_beg_dt, max(previous.qtr_end_dt) AS qtr_end_dt,
           max(next_day.retail_week_beg_dt) + 6 AS due_dt
    FROM retail_calendar AS latest
    JOIN retail_calendar AS next_day ON next_day.cal_dt = latest.cal_dt + 1
    JOIN retail_calendar AS previous ON previous.qtr_id = latest.qtr_id - 1
    WHERE latest.cal_dt = (SELECT max(trans_dt) FROM performance WHERE load_dt <= DATE '2025-05-12')
      AND latest.cal_dt >= DATE '2025-05-03'
),
totals AS (
    SELECT program_id, publisher_id, company_name, coalesce(COLUMNS('^(sub_)?bm$'), 'Unknown'),
           max(trans_dt) AS end_dt, sum(amount) AS igmb
    FROM ${rankable_values} AS feed
    JOIN run ON trans_dt BETWEEN qtr_beg_dt AND qtr_end_dt
    LEFT JOIN publishers USING (publisher_id)
    LEFT JOIN business_models USING (publisher_id)
    WHERE feed.load_dt <= DATE '2025-05-12'
    GROUP BY ALL
)
SELECT market, totals.*,
       row_number() OVER (PARTITION BY market, program_id ORDER BY igmb DESC, publisher_id, bm, sub_bm)::INT AS rk,
       (SELECT due_dt FROM run) AS due_dt
FROM totals JOIN ${market_programs} USING (program_id)
WHERE market IN ('ES', 'FR')
QUALIFY rk <= 125
