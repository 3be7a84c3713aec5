SELECT table_name, file_name,
    IF(l.action IN ('add', 'update', 'delete'), l.action, 'invalid') AS action,
    month_code, count(*) AS row_count
FROM all_logs l
GROUP BY 1, 2, 3, 4
