SELECT * FROM ${click_history} WHERE DATE '2025-05-12' - click_dt IN ${restated_ages}
