WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT file_name AS file FROM interactions_log)
    JOIN interactions_history ON coalesce(file_name, '') <= file
    QUALIFY place = max(place) OVER (PARTITION BY file, interaction_id)
        AND action IS DISTINCT FROM 'delete'
)
SELECT file AS file_name, contact_center_id, count(*) AS open_interactions,
    min(interaction_start) AS oldest_start
FROM states
WHERE interaction_end IS NULL
GROUP BY file, contact_center_id
