SELECT table_name, month_code, count(DISTINCT file_name) AS files, count(*) AS row_count
FROM all_logs
GROUP BY ALL
