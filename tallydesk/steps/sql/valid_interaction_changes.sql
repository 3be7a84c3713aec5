SELECT * EXCLUDE (month_code) FROM interactions_changes
