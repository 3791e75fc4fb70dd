WITH points AS (
    SELECT program_id, ln(sum(earning_usd)) AS x, ln(sum(igmb)) AS y
    FROM ${counted_events} JOIN retail_calendar ON cal_dt = trans_dt
    WHERE program_id IS NOT NULL AND publisher_id <> -999
    GROUP BY qtr_id, program_id, publisher_id
    HAVING sum(earning_usd) > 0 AND sum(igmb) > 0
)
SELECT program_id, count(*) AS points,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared
FROM points
GROUP BY program_id
