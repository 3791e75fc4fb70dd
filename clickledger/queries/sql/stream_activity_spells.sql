WITH days AS (
    SELECT publisher_id, click_dt, count(*) AS clicks,
           click_dt - lag(click_dt) OVER (PARTITION BY publisher_id ORDER BY click_dt) AS pause
    FROM ${valid_clicks}
    WHERE click_dt IS NOT NULL AND publisher_id <> -999
    GROUP BY publisher_id, click_dt
)
SELECT publisher_id, min(click_dt) AS first_dt, max(click_dt) AS last_dt, sum(clicks)::BIGINT AS click_all
FROM (SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY publisher_id ORDER BY click_dt) AS spell FROM days)
GROUP BY publisher_id, spell
