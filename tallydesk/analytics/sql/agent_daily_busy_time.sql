WITH edges AS (
    SELECT agent_id, local_start::DATE AS work_date, work_seconds,
        unnest([interaction_start, agent_resolution_timestamp]) AS instant,
        unnest([1, -1]) AS step
    FROM measured
    WHERE agent_id IS NOT NULL AND work_seconds > 0
),
stretches AS (
    SELECT *, sum(step) OVER in_order AS running,
        date_diff('second', instant, lead(instant) OVER in_order) AS stretch
    FROM edges
    WINDOW in_order AS (PARTITION BY agent_id, work_date ORDER BY instant)
)
SELECT agent_id, work_date,
    count(*) FILTER (step = 1) AS interactions,
    (sum(work_seconds) FILTER (step = 1))::BIGINT AS summed_seconds,
    (sum(stretch) FILTER (running > 0))::BIGINT AS busy_seconds
FROM stretches
GROUP BY ALL
