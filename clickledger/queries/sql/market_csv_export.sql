SELECT market, trans_dt, program_id, publisher_id, company_name,
       sum(igmb_desktop) AS igmb_desktop, sum(igmb_mobile) AS igmb_mobile
FROM ${zero_filled_performance} JOIN ${market_programs} USING (program_id) LEFT JOIN publishers USING (publisher_id)
GROUP BY ALL
