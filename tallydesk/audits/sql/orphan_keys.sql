WITH judged AS (
    SELECT 'agent_id' AS column_name, agent_id AS id,
        agent_id IN (SELECT agent_id FROM agents_current) AS found,
        agent_id IN (SELECT agent_id FROM agents_history WHERE action IS DISTINCT FROM 'delete')
            AS once_found
    FROM interactions_current
    UNION ALL
    SELECT 'contact_center_id', contact_center_id,
        contact_center_id IN (SELECT contact_center_id FROM contact_centers_current),
        contact_center_id IN (
            SELECT contact_center_id FROM contact_centers_history
            WHERE action IS DISTINCT FROM 'delete'
        )
    FROM interactions_current
    UNION ALL
    SELECT 'category_id', category_id,
        category_id IN (SELECT category_id FROM service_categories_current),
        category_id IN (
            SELECT category_id FROM service_categories_history
            WHERE action IS DISTINCT FROM 'delete'
        )
    FROM interactions_current
)
SELECT column_name, id,
    CASE WHEN id IS NULL THEN 'missing' WHEN once_found THEN 'deleted' ELSE 'never_defined' END
        AS reason,
    count(*) AS interactions
FROM judged
WHERE found IS NOT TRUE
GROUP BY ALL
