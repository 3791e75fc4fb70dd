SELECT publisher_id, coalesce(bm, 'Unknown') AS bm, coalesce(sub_bm, 'Unknown') AS sub_bm, load_dt
FROM business_models AS entry
WHERE publisher_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY publisher_id ORDER BY load_dt DESC, entry.bm NULLS LAST, entry.sub_bm NULLS LAST
) = 1
