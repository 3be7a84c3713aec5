SELECT * EXCLUDE (month_code) FROM interactions_changes WHERE month_code IN ('202502', '202503')
