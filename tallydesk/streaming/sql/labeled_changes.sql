SELECT file_name, interaction_id, action,
    strftime(timezone('America/New_York', timezone('UTC', interaction_end)), '%Y-%m') AS month,
    contact_center_name, department,
    IF(lower(channel) = 'phone', 1, 0) AS is_call,
    call_duration_minutes
FROM interactions_changes
LEFT JOIN contact_centers_current USING (contact_center_id)
LEFT JOIN service_categories_current USING (category_id)
WHERE action != 'delete'
