WITH events AS (
    SELECT interaction_id, "timestamp" AS sent_at,
        interaction_end IS NULL AND action != 'delete' AS opens
    FROM interactions_changes
    WHERE interaction_id IS NOT NULL AND "timestamp" IS NOT NULL
        AND (lower(channel) = 'phone' OR interaction_end IS NOT NULL OR action = 'delete')
),
opened AS (
    SELECT interaction_id, min(sent_at) AS opened_at FROM events WHERE opens GROUP BY interaction_id
),
calls AS (
    SELECT *, (
        SELECT min(sent_at) FROM events
        WHERE events.interaction_id = opened.interaction_id AND NOT opens AND sent_at >= opened_at
    ) AS closed_at, (SELECT max(sent_at) FROM events) AS clock
    FROM opened
)
SELECT interaction_id, CASE WHEN closed_at IS NULL THEN 'active' ELSE 'withdrawn' END AS status,
    opened_at, opened_at + INTERVAL 24 HOUR AS raised_at, closed_at AS withdrawn_at,
    date_diff('second', opened_at, coalesce(closed_at, clock)) AS wait_seconds
FROM calls
WHERE coalesce(closed_at, clock) > opened_at + INTERVAL 24 HOUR
