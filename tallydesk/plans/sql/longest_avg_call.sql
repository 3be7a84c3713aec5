SELECT contact_center_name,
    sum(r.total_call_duration) AS total_call_duration,
    sum(r.total_calls)::BIGINT AS total_calls,
    sum(r.total_call_duration) / nullif(sum(r.total_calls), 0) AS avg_call_duration
FROM report r
WHERE contact_center_name IS NOT NULL
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1
LIMIT 1
