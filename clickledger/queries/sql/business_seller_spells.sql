-- A spell starts with each row that no earlier row reaches or touches.
WITH grades AS (SELECT * FROM ${business_grades} WHERE seller_id IS NOT NULL AND beg_dt <= end_dt),
starts AS (
    SELECT DISTINCT seller_id, beg_dt
    FROM grades AS later
    WHERE NOT EXISTS (
        FROM grades WHERE seller_id = later.seller_id AND beg_dt < later.beg_dt AND end_dt >= later.beg_dt - 1
    )
)
SELECT grades.seller_id, starts.beg_dt, max(end_dt) AS end_dt, count(*) AS segment_rows
FROM grades ASOF JOIN starts ON grades.seller_id = starts.seller_id AND grades.beg_dt >= starts.beg_dt
GROUP BY ALL
