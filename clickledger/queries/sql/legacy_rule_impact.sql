WITH figures AS (
    SELECT program_id, 'trans' AS figure, trans_desktop + trans_mobile AS legacy, 0 AS corrected
    FROM ${device_sales_history}
    UNION ALL
    SELECT program_id, 'trans', 0, count(DISTINCT sale_key)
    FROM ${keyed_sales} GROUP BY trans_dt, program_id, publisher_id, mobile
    UNION ALL
    SELECT program_id, 'irev', igmb, irev FROM ${affiliate_sales}
    UNION ALL
    SELECT program_id, 'b2c_igmb', igmb::DECIMAL(28, 2) * greatest(matches, 1), igmb
    FROM ${business_sales} WHERE channel_id = 6
),
totals AS (SELECT program_id, figure, coalesce(sum(COLUMNS(['legacy', 'corrected'])), 0) FROM figures GROUP BY ALL)
SELECT *, (legacy - corrected)::DOUBLE / nullif(abs(corrected), 0) AS overstatement FROM totals
