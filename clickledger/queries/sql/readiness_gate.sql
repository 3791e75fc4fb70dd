SELECT *, bool_or(fresh) OVER () AS ready, bool_and(fresh) OVER () AS ready_strict
FROM ${source_freshness}
WHERE source <> 'performance'
