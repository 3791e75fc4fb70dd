SELECT * FROM ${rankable_values} WHERE trans_dt BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
