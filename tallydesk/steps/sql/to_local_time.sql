SELECT interaction_id, interaction_end, shown AS local_end
FROM interactions_current LEFT JOIN local_texts ON instant = interaction_end
