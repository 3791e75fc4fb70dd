WITH figures AS (
    SELECT qtr_id, program_id, publisher_id, count(channel_id) AS sale_rows, count(click_id) AS clicks,
           count(DISTINCT sale_key) AS trans, coalesce(sum(igmb), 0) AS amount
    FROM (FROM ${keyed_sales} UNION ALL BY NAME FROM ${valid_clicks} AS clicks(trans_dt))
    JOIN retail_calendar ON cal_dt = trans_dt
    WHERE program_id IS NOT NULL
    GROUP BY ALL
    HAVING sale_rows > 0
),
paired AS (
    SELECT coalesce(later.qtr_id, earlier.qtr_id + 1) AS qtr_id,
           coalesce(later.program_id, earlier.program_id) AS program_id,
           coalesce(earlier.amount, 0) AS g0, coalesce(later.amount, 0) AS g1,
           earlier.clicks AS c0, later.clicks AS c1, earlier.trans AS t0, later.trans AS t1,
           CASE WHEN c0 IS NULL THEN 'new' WHEN c1 IS NULL THEN 'lost'
                WHEN least(c0, c1, t0, t1) > 0 THEN 'split' ELSE 'other' END AS kind
    FROM figures AS earlier
    FULL JOIN figures AS later
      ON later.qtr_id = earlier.qtr_id + 1 AND later.program_id = earlier.program_id
     AND later.publisher_id IS NOT DISTINCT FROM earlier.publisher_id
)
SELECT qtr_id, program_id, sum(g0) AS prev_igmb, sum(g1) AS igmb,
       sum(if(kind = 'new', g1 - g0, 0))::DOUBLE AS new_effect,
       sum(if(kind = 'lost', g1 - g0, 0))::DOUBLE AS lost_effect,
       sum(if(kind = 'split', (c1 - c0) * g0::DOUBLE / c0, 0)) AS traffic_effect,
       sum(if(kind = 'split', (t1 / t0 - c1 / c0) * g0, 0)) AS conversion_effect,
       sum(if(kind = 'split', g1 - g0::DOUBLE * t1 / t0, 0)) AS basket_effect,
       sum(if(kind = 'other', g1 - g0, 0))::DOUBLE AS other_effect
FROM paired
GROUP BY ALL
HAVING count(c0) > 0 AND count(c1) > 0
