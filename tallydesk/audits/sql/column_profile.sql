WITH delivered AS (
    SELECT file_name, column_name,
        count(*) FILTER (cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NULL', 'NaN')) AS missing
    FROM (FROM interactions UNION ALL BY NAME SELECT * EXCLUDE (action) FROM interactions_delta)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
    GROUP BY ALL
),
typed AS (
    SELECT file_name, column_name, count(*) AS row_count, count(cell) AS readable,
        count(DISTINCT cell) AS distinct_values
    FROM (
        SELECT COLUMNS(* EXCLUDE (action, month_code))::VARCHAR
        FROM (
            -- Adding 0 makes -0.0 print like the 0.0 that it equals.
            SELECT * REPLACE (
                call_duration_minutes + 0 AS call_duration_minutes,
                satisfaction_rating + 0 AS satisfaction_rating
            )
            FROM (FROM interactions_snapshot UNION ALL BY NAME FROM interactions_log)
        )
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
    GROUP BY ALL
)
SELECT d.file_name, d.column_name, row_count, missing,
    row_count - missing - readable AS unreadable, distinct_values
FROM delivered d
JOIN typed t ON d.file_name IS NOT DISTINCT FROM t.file_name AND d.column_name = t.column_name
