WITH quarter AS (
    SELECT max(previous.qtr_beg_dt) AS qtr_beg_dt, max(previous.qtr_end_dt) AS qtr_end_dt
    FROM retail_calendar AS latest JOIN retail_calendar AS previous ON previous.qtr_id = latest.qtr_id - 1
    WHERE latest.cal_dt = ${latest_loaded_performance_date}
),
totals AS (
    SELECT program_id, publisher_id, company_name, coalesce(COLUMNS('^(sub_)?bm$'), 'Unknown'),
           max(trans_dt) AS end_dt, sum(amount) AS igmb
    FROM (FROM ${rankable_values} WHERE load_dt <= DATE '2025-05-12')
    JOIN quarter ON trans_dt BETWEEN qtr_beg_dt AND qtr_end_dt
    LEFT JOIN publishers USING (publisher_id)
    LEFT JOIN ${business_model_upsert} USING (publisher_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY igmb DESC, publisher_id)::INT AS rk FROM totals
