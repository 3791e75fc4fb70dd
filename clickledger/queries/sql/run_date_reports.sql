WITH runs(as_of, listed) AS (VALUES (DATE '2024-07-01', ['UK', 'DE']), (DATE '2025-02-10', ['FR', 'FRITES'])),
latest AS (
    SELECT as_of, max(trans_dt) AS latest_dt
    FROM runs JOIN performance ON load_dt <= as_of AND trans_dt >= as_of - 10
    GROUP BY ALL
),
quarters AS (
    SELECT as_of, latest_dt, max(previous.qtr_beg_dt) AS qtr_beg_dt, max(previous.qtr_end_dt) AS qtr_end_dt
    FROM latest
    JOIN retail_calendar AS today ON today.cal_dt = latest_dt
    JOIN retail_calendar AS previous ON previous.qtr_id = today.qtr_id - 1
    GROUP BY ALL
),
weeks AS (
    SELECT DISTINCT as_of, quarters.qtr_beg_dt, quarters.qtr_end_dt, retail_week_beg_dt AS week_beg_dt
    FROM quarters
    JOIN retail_calendar ON retail_week_beg_dt > quarters.qtr_end_dt AND retail_week_beg_dt + 6 <= latest_dt
),
leaders AS (
    SELECT as_of, program_id, publisher_id,
           row_number() OVER (
               PARTITION BY as_of, program_id
               ORDER BY sum(coalesce(igmb_desktop, 0) + coalesce(igmb_mobile, 0)) DESC, publisher_id
           )::INT AS rk
    FROM quarters JOIN performance ON load_dt <= as_of AND trans_dt BETWEEN qtr_beg_dt AND qtr_end_dt
    WHERE publisher_id <> -999
    GROUP BY as_of, program_id, publisher_id
    QUALIFY rk <= 125
),
lines AS (
    SELECT as_of, market, program_id, rk, week_beg_dt, publisher_id, company_name, qtr_beg_dt, qtr_end_dt
    FROM leaders JOIN runs USING (as_of) JOIN weeks USING (as_of) JOIN ${market_programs} USING (program_id)
    LEFT JOIN publishers USING (publisher_id)
    WHERE list_contains(listed, market)
)
SELECT lines.*, count(click_id) AS click_all, coalesce(sum(earning_usd), 0) AS spend,
       coalesce(sum(igmb), 0) AS igmb, coalesce(sum(irev), 0) AS irev
FROM lines
LEFT JOIN ${counted_events} AS event
  ON event.program_id = lines.program_id AND event.publisher_id = lines.publisher_id
 AND trans_dt BETWEEN week_beg_dt AND week_beg_dt + 6 AND load_dt <= as_of
GROUP BY ALL
