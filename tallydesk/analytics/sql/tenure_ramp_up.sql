SELECT CASE WHEN tenure >= 0 THEN least(tenure // 30, 12)::INT END AS tenure_band,
    count(*) AS interactions,
    count(DISTINCT agent_id) AS agents,
    avg(work_seconds / 60) FILTER (work_seconds >= 0) AS avg_work_minutes,
    avg(rating) AS avg_rating
FROM (
    SELECT *, local_start::DATE - (
        SELECT min(hire_date) FROM agents_current a WHERE a.agent_id = m.agent_id
    ) AS tenure
    FROM measured m
)
GROUP BY ALL
