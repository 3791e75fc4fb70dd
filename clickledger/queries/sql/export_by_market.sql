SELECT market, daily.* FROM ${daily_history_backfill} AS daily JOIN ${market_programs} USING (program_id)
