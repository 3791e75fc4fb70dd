WITH ranks AS (
    SELECT program_id, publisher_id, sum(amount) AS true_igmb,
           row_number() OVER (PARTITION BY program_id ORDER BY sum(amount) DESC, publisher_id)::INT AS true_rk
    FROM ${last_quarter_values}
    GROUP BY program_id, publisher_id
),
repeated AS (
    SELECT publisher_id, count(*) AS label_rows, count(DISTINCT (bm, sub_bm)) AS labels
    FROM ${labels_as_shown}
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT program_id, publisher_id, label_rows, labels, true_igmb, true_rk, true_igmb * label_rows AS ranked_igmb
FROM ranks JOIN repeated USING (publisher_id)
