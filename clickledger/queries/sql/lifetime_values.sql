SELECT program_id, publisher_id, sum(igmb_desktop + igmb_mobile) AS igmb FROM ${zero_filled_performance} GROUP BY ALL
