SELECT * FROM ${publisher_daily}
