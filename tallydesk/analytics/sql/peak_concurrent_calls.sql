WITH edges AS (
    SELECT contact_center_id, local_start::DATE AS call_date,
        unnest([interaction_start, interaction_end]) AS instant, unnest([1, -1]) AS step
    FROM measured
    WHERE is_call AND interaction_end > interaction_start
),
starts AS (
    SELECT *, sum(step) OVER (PARTITION BY contact_center_id ORDER BY instant) AS running
    FROM edges
    QUALIFY step = 1
)
SELECT contact_center_id, call_date, count(*) AS calls_started, max(running)::BIGINT AS peak_calls,
    first(instant ORDER BY running DESC, instant) AS peak_at
FROM starts
GROUP BY ALL
