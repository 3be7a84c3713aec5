WITH sent AS (
    SELECT *,
        min("timestamp") FILTER (lower(channel) = 'phone' AND interaction_end IS NULL)
            OVER (PARTITION BY interaction_id) AS opened_at
    FROM interactions_changes
    WHERE action != 'delete' AND interaction_id IS NOT NULL
)
SELECT interaction_id, opened_at,
    min("timestamp") FILTER (interaction_end IS NOT NULL AND "timestamp" >= opened_at) AS closed_at,
    date_diff('second', opened_at, closed_at) AS wait_seconds
FROM sent
WHERE opened_at IS NOT NULL
GROUP BY interaction_id, opened_at
