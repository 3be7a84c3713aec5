WITH traced AS (
    SELECT file_name,
        min(file_name) OVER (
            PARTITION BY action, interaction_id, "timestamp", channel, category_id, agent_id,
                contact_center_id, interaction_start, agent_resolution_timestamp, interaction_end,
                call_duration_minutes, satisfaction_rating
        ) AS first_file,
        count(*) OVER (PARTITION BY file_name) AS in_file
    FROM (SELECT DISTINCT * FROM interactions_changes)
)
SELECT file_name, first_file, count(*) AS changes, count(*) / max(in_file) AS share
FROM traced
WHERE first_file != file_name
GROUP BY file_name, first_file
