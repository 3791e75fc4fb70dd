SELECT program_id, trans_dt, sum(igmb) AS igmb, sum(irev) AS irev, sum(trans)::BIGINT AS trans
FROM ${b2c_history_backfill}
GROUP BY ALL
