-- In the main scheme, the first three of every six segment codes are business grades.
SELECT * FROM seller_segments
WHERE group_cd BETWEEN 36 AND 41
  AND segment_cd IN (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)
