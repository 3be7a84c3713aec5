SELECT table_name, file_name, id,
    count(*) FILTER (action = 'add') AS adds,
    count(*) FILTER (action = 'update') AS updates,
    count(*) FILTER (action = 'delete') AS deletes,
    IF(adds > 0, 'add', 'update') AS winner
FROM all_logs
WHERE action IN ('add', 'update', 'delete')
GROUP BY table_name, file_name, id
HAVING count(DISTINCT action) > 1
