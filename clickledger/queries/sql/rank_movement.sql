WITH ranks AS (SELECT * FROM ${quarterly_ranks} WHERE program_id IS NOT NULL),
earlier AS (SELECT qtr_id + 1 AS qtr_id, program_id, publisher_id, rk AS prev_rk, igmb AS prev_igmb FROM ranks)
SELECT qtr_id, program_id, publisher_id, rk, igmb, prev_rk, prev_igmb,
       CASE WHEN rk <= 125 AND prev_rk <= 125 THEN 'stayed' WHEN rk <= 125 THEN 'entered' ELSE 'left' END AS movement
FROM ranks FULL JOIN earlier USING (qtr_id, program_id, publisher_id)
WHERE (rk <= 125 OR prev_rk <= 125) AND qtr_id IN (SELECT qtr_id FROM ranks)
