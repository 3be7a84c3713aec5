WITH RECURSIVE links AS (
    SELECT DISTINCT agent_id, contact_center_id AS center
    FROM agents_history
    WHERE action IS DISTINCT FROM 'delete' AND agent_id IS NOT NULL AND center IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.center, b.center AS other FROM links a JOIN links b USING (agent_id)
),
reachable AS (
    SELECT center, other FROM neighbours
    UNION
    SELECT r.center, n.other FROM reachable r JOIN neighbours n ON n.center = r.other
)
SELECT DISTINCT agent_id, pool_id,
    count(DISTINCT agent_id) OVER (PARTITION BY pool_id) AS pool_agents,
    count(DISTINCT center) OVER (PARTITION BY pool_id) AS pool_centers
FROM links JOIN (SELECT center, min(other) AS pool_id FROM reachable GROUP BY ALL) USING (center)
