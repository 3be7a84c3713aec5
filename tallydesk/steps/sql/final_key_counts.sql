SELECT table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
    count(*) - count(id) AS missing_keys
FROM (
    SELECT 'agents' AS table_name, agent_id AS id FROM agents_filled
    UNION ALL SELECT 'contact_centers', contact_center_id FROM contact_centers_filled
    UNION ALL SELECT 'service_categories', category_id FROM service_categories_filled
    UNION ALL SELECT 'interactions', interaction_id FROM interactions_final
)
GROUP BY ALL
