WITH sums AS (
    SELECT program_id, publisher_id,
           coalesce(sum(igmb) FILTER (back = 0), 0) AS igmb,
           coalesce(sum(igmb) FILTER (back = 7), 0) AS igmb_prev_week,
           coalesce(sum(igmb) FILTER (back = 91), 0) AS igmb_prev_quarter,
           coalesce(sum(igmb) FILTER (back = 364), 0) AS igmb_prev_year
    FROM ${affiliate_sales}
    JOIN unnest([0, 7, 91, 364]) AS weeks(back) ON trans_dt + back BETWEEN DATE '2025-05-04' AND DATE '2025-05-10'
    GROUP BY ALL
)
SELECT *,
       (igmb - igmb_prev_week)::DOUBLE / nullif(abs(igmb_prev_week), 0) AS wow,
       (igmb - igmb_prev_quarter)::DOUBLE / nullif(abs(igmb_prev_quarter), 0) AS qoq,
       (igmb - igmb_prev_year)::DOUBLE / nullif(abs(igmb_prev_year), 0) AS yoy
FROM sums
