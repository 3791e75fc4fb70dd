SELECT max(trans_dt) AS max_dt FROM performance WHERE trans_dt >= DATE '2025-05-02' AND load_dt <= DATE '2025-05-12'
