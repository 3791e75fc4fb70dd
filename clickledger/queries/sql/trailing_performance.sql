WITH daily AS (
    SELECT program_id, publisher_id, trans_dt, sum(amount) AS igmb
    FROM ${rankable_values}
    WHERE trans_dt IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       sum(past.igmb) FILTER (today.trans_dt - past.trans_dt < 7) AS igmb_7d,
       sum(past.igmb) AS igmb_28d, count(*) AS active_days_28d
FROM daily AS today
JOIN daily AS past
  ON past.publisher_id = today.publisher_id AND past.program_id IS NOT DISTINCT FROM today.program_id
 AND today.trans_dt - past.trans_dt BETWEEN 0 AND 27
GROUP BY ALL
