SELECT DISTINCT trans_dt, program_id, publisher_id FROM earnings
