SELECT table_name, file_name, action, count(*) AS row_count
FROM all_logs
WHERE action IS NULL OR action NOT IN ('add', 'update', 'delete')
GROUP BY ALL
