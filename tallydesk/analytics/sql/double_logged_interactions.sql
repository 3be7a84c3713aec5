WITH gaps AS (
    SELECT *, date_diff('second', lag(interaction_start) OVER (
        PARTITION BY agent_id, contact_center_id, category_id ORDER BY interaction_start
    ), interaction_start) AS gap
    FROM interactions_current
    WHERE (interaction_id || agent_id || contact_center_id || category_id) IS NOT NULL
        AND interaction_start IS NOT NULL
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (
        PARTITION BY agent_id, contact_center_id, category_id ORDER BY interaction_start
    ) AS burst
    FROM gaps
)
SELECT agent_id, contact_center_id, category_id,
    min(interaction_start) AS first_start,
    max(interaction_start) AS last_start,
    count(DISTINCT interaction_id) AS distinct_ids,
    first(interaction_id ORDER BY interaction_start, interaction_id) AS keep_id
FROM bursts
GROUP BY agent_id, contact_center_id, category_id, burst
HAVING distinct_ids > 1
