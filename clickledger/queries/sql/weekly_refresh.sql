-- The extracts show the stored table as the last ready run left it.
WITH runs AS (SELECT age, unnest([DATE '2025-05-05', DATE '2025-05-12']) AS run_dt FROM ${restated_ages}),
published AS (
    SELECT max(run_dt) FROM runs
    WHERE EXISTS (FROM ${all_facts} WHERE source <> 'performance' AND load_dt <= run_dt AND trans_dt >= run_dt - 2)
),
restated AS (
    SELECT run_dt - age::INT AS trans_dt, max(run_dt) AS run_dt FROM runs WHERE run_dt <= (FROM published) GROUP BY ALL
)
SELECT market, trans_dt, program_id, publisher_id,
       coalesce(sum(igmb) FILTER (NOT mobile), 0) AS igmb_desktop,
       coalesce(sum(igmb) FILTER (mobile), 0) AS igmb_mobile,
       coalesce(sum(earning_usd), 0) AS spend, count(click_id) AS click_all
FROM ${counted_events} JOIN restated USING (trans_dt) JOIN ${market_programs} USING (program_id)
WHERE load_dt <= run_dt
GROUP BY ALL
