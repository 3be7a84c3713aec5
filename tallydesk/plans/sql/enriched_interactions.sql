SELECT interaction_id, month, agent_id, contact_center_id, contact_center_name, category_id,
    department, is_call::INT AS is_call, call_duration_minutes
FROM labeled_runs
WHERE run = 'all'
