SELECT trans_dt, program_id, publisher_id,
       coalesce(igmb_desktop, 0) AS igmb_desktop, coalesce(igmb_mobile, 0) AS igmb_mobile
FROM performance
