WITH frozen AS (
    SELECT program_id, publisher_id, sum(amount) AS frozen_igmb,
           row_number() OVER (PARTITION BY program_id ORDER BY sum(amount) DESC, publisher_id)::INT AS frozen_rk
    FROM ${last_quarter_values}
    WHERE load_dt <= DATE '2025-04-07'
    GROUP BY program_id, publisher_id
),
complete AS (
    SELECT program_id, publisher_id, sum(amount) AS final_igmb,
           row_number() OVER (PARTITION BY program_id ORDER BY sum(amount) DESC, publisher_id)::INT AS final_rk
    FROM ${last_quarter_values}
    GROUP BY program_id, publisher_id
)
SELECT complete.program_id, complete.publisher_id, frozen_rk, final_rk, frozen_igmb, final_igmb,
       frozen_rk - final_rk AS places_gained
FROM complete
LEFT JOIN frozen
  ON frozen.publisher_id = complete.publisher_id AND frozen.program_id IS NOT DISTINCT FROM complete.program_id
WHERE frozen_rk <= 125 OR final_rk <= 125
