SELECT i.* REPLACE (
    IF(i.agent_id IN (SELECT agent_id FROM agents_current), i.agent_id, 'Unknown') AS agent_id,
    IF(i.contact_center_id IN (SELECT contact_center_id FROM contact_centers_current),
        i.contact_center_id, 'Unknown') AS contact_center_id,
    IF(i.category_id IN (SELECT category_id FROM service_categories_current),
        i.category_id, 'Unknown') AS category_id
)
FROM interactions_current i
