SELECT * FROM performance WHERE publisher_id <> -999
