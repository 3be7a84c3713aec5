SELECT * EXCLUDE (month_code, place) FROM agents_history
