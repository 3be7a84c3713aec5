SELECT 'contact_centers' AS table_name, contact_center_id AS id, contact_center_name AS label
FROM contact_centers_filled
UNION ALL
SELECT 'service_categories', category_id, department FROM service_categories_filled
UNION ALL
SELECT 'agents', agent_id, full_name FROM agents_filled
