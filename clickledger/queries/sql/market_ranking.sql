WITH totals AS (
    SELECT market, publisher_id, count(DISTINCT program_id) AS programs, sum(amount) AS igmb
    FROM ${last_quarter_values} JOIN ${market_programs} USING (program_id)
    GROUP BY ALL
)
SELECT market, row_number() OVER (PARTITION BY market ORDER BY igmb DESC, publisher_id)::INT AS rk,
       publisher_id, company_name, programs, igmb
FROM totals LEFT JOIN publishers USING (publisher_id)
QUALIFY rk <= 125
