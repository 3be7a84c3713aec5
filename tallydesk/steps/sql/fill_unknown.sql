SELECT * FROM interactions_filled
