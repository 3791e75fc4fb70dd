WITH clicks AS (SELECT * FROM affiliate_clicks WHERE click_dt IS NOT NULL AND publisher_id <> -999),
daily AS (
    SELECT publisher_id, click_dt, count(*) AS click_rows,
           count(*) FILTER (reason_cd IS DISTINCT FROM 0) AS rejected_rows
    FROM clicks
    GROUP BY ALL
),
busy AS (
    SELECT publisher_id, click_dt, click_rows,
           (SELECT coalesce(sum(click_rows), 0)::BIGINT FROM daily
            WHERE publisher_id = day.publisher_id AND day.click_dt - click_dt BETWEEN 1 AND 28) AS prior_rows,
           rejected_rows,
           (SELECT reason_cd FROM clicks
            WHERE publisher_id = day.publisher_id AND click_dt = day.click_dt AND reason_cd <> 0
            GROUP BY reason_cd ORDER BY count(*) DESC, reason_cd LIMIT 1) AS top_reason_cd
    FROM daily AS day
    WHERE click_rows >= 20
)
SELECT * FROM busy WHERE 28 * click_rows > 5 * prior_rows
