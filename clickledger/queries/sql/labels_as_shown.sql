SELECT publisher_id, coalesce(bm, 'Unknown') AS bm, coalesce(sub_bm, 'Unknown') AS sub_bm, load_dt FROM business_models
