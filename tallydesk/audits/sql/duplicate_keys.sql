WITH images AS (
    SELECT 'agents' AS table_name, agent_id AS id, file_name, to_json(t)::VARCHAR AS image
    FROM agents_survivors t
    UNION ALL
    SELECT 'contact_centers', contact_center_id, file_name, to_json(t)::VARCHAR
    FROM contact_centers_survivors t
    UNION ALL
    SELECT 'service_categories', category_id, file_name, to_json(t)::VARCHAR
    FROM service_categories_survivors t
    UNION ALL
    SELECT 'interactions', interaction_id, file_name, to_json(t)::VARCHAR
    FROM interactions_survivors t
)
SELECT table_name, id, count(*) AS row_count, count(DISTINCT image) AS distinct_rows,
    max(file_name) AS source_file
FROM images
GROUP BY table_name, id
HAVING count(*) > 1
