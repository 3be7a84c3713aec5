WITH means AS (
    SELECT contact_center_name, count(*) AS calls, avg(work_seconds / 60) AS avg_work_minutes,
        avg(call_duration_minutes) AS avg_logged_minutes
    FROM named_calls
    GROUP BY ALL
)
SELECT *,
    CASE WHEN avg_work_minutes IS NOT NULL THEN (
        SELECT 1 + count(*) FROM means o
        WHERE round(o.avg_work_minutes, 6) > round(m.avg_work_minutes, 6)
    )::INT END AS work_rank,
    CASE WHEN avg_logged_minutes IS NOT NULL THEN (
        SELECT 1 + count(*) FROM means o
        WHERE round(o.avg_logged_minutes, 6) > round(m.avg_logged_minutes, 6)
    )::INT END AS logged_rank
FROM means m
