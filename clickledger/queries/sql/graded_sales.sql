SELECT * FROM ${sales_with_grades} WHERE segment_cd IS NOT NULL
