SELECT * FROM interactions_current
