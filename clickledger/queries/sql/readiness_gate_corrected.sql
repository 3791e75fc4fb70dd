SELECT source, max_dt, lag_days, fresh, ready_strict AS ready FROM ${readiness_gate}
