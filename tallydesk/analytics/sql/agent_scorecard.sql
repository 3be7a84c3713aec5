SELECT agent_id, month,
    (SELECT min(full_name) FROM agents_current a WHERE a.agent_id = m.agent_id) AS full_name,
    count(*) AS interactions,
    count(*) FILTER (is_call) AS calls,
    avg(work_seconds / 60) FILTER (work_seconds >= 0) AS avg_work_minutes,
    avg(rating) AS avg_rating,
    rank() OVER (PARTITION BY month ORDER BY count(*) DESC) AS volume_rank
FROM measured m
WHERE agent_id IS NOT NULL
GROUP BY agent_id, month
