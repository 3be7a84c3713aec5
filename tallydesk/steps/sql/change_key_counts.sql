SELECT table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
    count(*) - count(id) AS missing_keys
FROM all_logs
GROUP BY ALL
