SELECT * FROM ${spend_daily}
