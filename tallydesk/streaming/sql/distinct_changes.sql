SELECT DISTINCT * EXCLUDE (file_name, month_code) FROM interactions_changes
