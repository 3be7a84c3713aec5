WITH touched AS (SELECT DISTINCT file_name AS file, interaction_id FROM interactions_changes),
states AS (
    -- Adding 0 makes -0.0 print like the 0.0 that it equals.
    SELECT * EXCLUDE (action, file_name, month_code, place) REPLACE (
        call_duration_minutes + 0 AS call_duration_minutes,
        satisfaction_rating + 0 AS satisfaction_rating
    )
    FROM (SELECT *, unnest([false, true]) AS is_after FROM touched)
    JOIN interactions_history USING (interaction_id)
    WHERE coalesce(file_name, '') < file OR (is_after AND file_name = file)
    QUALIFY place = max(place) OVER (PARTITION BY file, interaction_id, is_after)
        AND action IS DISTINCT FROM 'delete'
),
cells AS (
    SELECT file, column_name,
        max(cell) FILTER (is_after = 'false') AS was,
        max(cell) FILTER (is_after = 'true') AS becomes
    FROM (SELECT COLUMNS(*)::VARCHAR FROM states)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (file, interaction_id, is_after)))
    )
    GROUP BY file, interaction_id, column_name
    HAVING count(*) = 2 AND count(DISTINCT is_after) = 2
)
SELECT file AS file_name, column_name, count(*) AS corrections,
    count(*) FILTER (was IS NULL AND becomes IS NOT NULL) AS filled,
    count(*) FILTER (was IS NOT NULL AND becomes IS NULL) AS wiped,
    count(*) FILTER (was != becomes) AS altered
FROM cells
GROUP BY ALL
