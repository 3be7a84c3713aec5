SELECT interaction_id, channel, is_call::INT AS is_call FROM measured
