WITH files AS (SELECT DISTINCT file_name AS file FROM interactions_log),
before_file AS (
    SELECT file, interaction_id
    FROM files JOIN interactions_history ON coalesce(file_name, '') < file
    QUALIFY place = max(place) OVER (PARTITION BY file, interaction_id)
        AND action IS DISTINCT FROM 'delete'
),
after_file AS (
    SELECT file
    FROM files JOIN interactions_history ON coalesce(file_name, '') <= file
    QUALIFY place = max(place) OVER (PARTITION BY file, interaction_id)
        AND action IS DISTINCT FROM 'delete'
),
touched AS (
    SELECT file_name, bool_or(action != 'delete') AS upserted,
        EXISTS (
            FROM before_file b
            WHERE b.file = c.file_name AND b.interaction_id IS NOT DISTINCT FROM c.interaction_id
        ) AS had_rows
    FROM interactions_changes c
    GROUP BY file_name, interaction_id
)
SELECT f.file AS file_name,
    count(*) FILTER (upserted AND NOT had_rows) AS inserted,
    count(*) FILTER (upserted AND had_rows) AS replaced,
    count(*) FILTER (NOT upserted AND had_rows) AS deleted,
    count(*) FILTER (NOT upserted AND NOT had_rows) AS ignored_deletes,
    (SELECT count(*) FROM before_file b WHERE b.file = f.file) AS rows_before,
    (SELECT count(*) FROM after_file a WHERE a.file = f.file) AS rows_after
FROM files f LEFT JOIN touched t ON t.file_name = f.file
GROUP BY f.file
