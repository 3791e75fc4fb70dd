SELECT trans_dt, program_id, publisher_id, sum(igmb) AS igmb, sum(irev) AS irev FROM ${affiliate_sales} GROUP BY ALL
