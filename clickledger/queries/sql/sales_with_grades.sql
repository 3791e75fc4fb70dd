SELECT * EXCLUDE (position) FROM (
    SELECT sale.*, segment_cd, nullif(count(segment_cd), 0) AS segment_rows
    FROM (SELECT *, row_number() OVER () AS position FROM sale_transactions) AS sale
    LEFT JOIN ${business_grades} AS grade ON grade.seller_id = sale.seller_id AND trans_dt BETWEEN beg_dt AND end_dt
    GROUP BY ALL
)
