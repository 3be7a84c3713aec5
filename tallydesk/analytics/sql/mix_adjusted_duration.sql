SELECT contact_center_id, count(*) AS calls, avg(call_duration_minutes) AS avg_minutes,
    avg(usual) AS expected_minutes, avg_minutes / nullif(expected_minutes, 0) AS duration_ratio
FROM (
    SELECT *, avg(call_duration_minutes) OVER (PARTITION BY category_id) AS usual
    FROM measured
    WHERE is_call AND call_duration_minutes >= 0
)
GROUP BY contact_center_id
