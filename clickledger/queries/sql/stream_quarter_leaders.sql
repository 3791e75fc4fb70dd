SELECT * FROM ${quarterly_ranks} WHERE rk <= 125
