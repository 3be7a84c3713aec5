SELECT * FROM interactions_final
