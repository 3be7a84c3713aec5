SELECT * FROM agents_filled
