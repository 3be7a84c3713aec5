SELECT table_name, file_name, month_code,
    row_number() OVER (PARTITION BY table_name ORDER BY file_name)::INT AS apply_order,
    coalesce(month_code IN ('202502', '202503'), false) AS selected,
    count(*) FILTER (action = 'add') AS adds,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'delete') AS deletes,
    count(*) - adds - updates - deletes AS invalid,
    count(DISTINCT id) FILTER (action IN ('add', 'update', 'delete')) AS distinct_keys
FROM all_logs
GROUP BY table_name, file_name, month_code
