SELECT *
FROM (
    SELECT 'agent_id' AS column_name, agent_id AS id FROM agents_current
    UNION SELECT 'contact_center_id', contact_center_id FROM contact_centers_current
    UNION SELECT 'category_id', category_id FROM service_categories_current
)
WHERE id IS NOT NULL
