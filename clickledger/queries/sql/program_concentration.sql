WITH shares AS (
    SELECT *, sum(igmb) OVER everyone AS whole, count(*) OVER everyone AS n,
           sum(igmb) OVER (PARTITION BY qtr_id, program_id ORDER BY rk) AS running
    FROM ${quarterly_ranks}
    WHERE igmb > 0
    WINDOW everyone AS (PARTITION BY qtr_id, program_id)
)
SELECT qtr_id, program_id, count(*) AS publishers, sum(igmb) AS igmb,
       sum(igmb) FILTER (rk <= 125)::DOUBLE / sum(igmb)::DOUBLE AS leaders_share,
       count(*) FILTER (running * 10 < whole * 8) + 1 AS publishers_for_80,
       sum(pow(igmb::DOUBLE / whole::DOUBLE, 2)) AS hhi,
       max(igmb) FILTER (n - rk + 1 = (n + 1) // 2) AS median_igmb
FROM shares
GROUP BY ALL
