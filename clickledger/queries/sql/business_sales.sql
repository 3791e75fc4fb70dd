WITH judged AS (
    SELECT sale.*, site_id,
           CASE WHEN site_id IN (0, 15, 100) THEN 'segment' WHEN designation_id = 2 THEN 'designation' END AS basis,
           (SELECT count(*) FROM ${business_grades} AS grade
            WHERE grade.seller_id = sale.seller_id AND trans_dt BETWEEN beg_dt AND end_dt) AS matches
    FROM sale_transactions AS sale JOIN sellers ON seller_id = user_id
    WHERE site_id IS NOT NULL
)
SELECT * FROM judged WHERE basis = 'designation' OR basis = 'segment' AND matches > 0
