SELECT * EXCLUDE (action, file_name), file_name AS source_file, action FROM interactions_survivors
