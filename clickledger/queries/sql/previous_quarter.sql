SELECT max(qtr_beg_dt) AS qtr_beg_dt, max(qtr_end_dt) AS qtr_end_dt FROM ${previous_quarter_days}
