SELECT table_name, file_name AS source_file, count(*) AS row_count
FROM (
    SELECT 'agents' AS table_name, file_name FROM agents_survivors
    UNION ALL SELECT 'contact_centers', file_name FROM contact_centers_survivors
    UNION ALL SELECT 'service_categories', file_name FROM service_categories_survivors
    UNION ALL SELECT 'interactions', file_name FROM interactions_survivors
)
GROUP BY ALL
