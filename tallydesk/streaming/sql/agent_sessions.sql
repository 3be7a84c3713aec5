WITH gaps AS (
    SELECT *, date_diff('second', lag(interaction_start) OVER in_order, interaction_start) AS gap
    FROM interactions_changes
    WHERE action = 'add' AND agent_id IS NOT NULL AND interaction_start IS NOT NULL
    WINDOW in_order AS (PARTITION BY agent_id ORDER BY interaction_start)
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY agent_id ORDER BY interaction_start) AS stint
    FROM gaps
)
SELECT agent_id, min(interaction_start) AS first_start, max(interaction_start) AS last_start,
    count(*) AS interactions, count(*) FILTER (lower(channel) = 'phone') AS calls
FROM numbered
GROUP BY agent_id, stint
