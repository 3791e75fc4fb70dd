SELECT * FROM ${publisher_ranking} WHERE rk <= 125
