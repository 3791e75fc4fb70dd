SELECT * FROM sellers WHERE site_id NOT IN (0, 15, 100)
