WITH defined AS (
    SELECT 'agent_id' AS column_name, agent_id AS id, action, month_code FROM agents_history
    UNION ALL
    SELECT 'contact_center_id', contact_center_id, action, month_code FROM contact_centers_history
    UNION ALL
    SELECT 'category_id', category_id, action, month_code FROM service_categories_history
),
arrivals AS (
    SELECT column_name, id, min(month_code) FILTER (action != 'delete') AS known_from
    FROM defined
    GROUP BY column_name, id
    HAVING count(action) = count(*)
),
uses AS (
    UNPIVOT (FROM interactions_changes WHERE action != 'delete')
    ON agent_id, contact_center_id, category_id INTO NAME column_name VALUE id
)
SELECT column_name, id, known_from, min(month_code) AS first_used, count(*) AS early_rows
FROM uses JOIN arrivals USING (column_name, id)
WHERE month_code < known_from
GROUP BY ALL
