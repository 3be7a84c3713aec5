SELECT * EXCLUDE (action, file_name), file_name AS source_file FROM interactions_survivors
