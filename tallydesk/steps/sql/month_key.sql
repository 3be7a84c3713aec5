SELECT interaction_id, interaction_end, month FROM measured
