SELECT * FROM earnings EXCEPT ALL SELECT * FROM ${appended_window_earnings}
