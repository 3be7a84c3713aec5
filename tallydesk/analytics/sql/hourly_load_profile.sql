SELECT contact_center_id, isodow(local_start)::INT AS weekday, hour(local_start)::INT AS hour,
    count(*) AS interactions,
    count(*) FILTER (is_call) AS calls,
    coalesce(sum(call_duration_minutes) FILTER (is_call AND call_duration_minutes > 0), 0)
        AS call_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY contact_center_id) AS share
FROM measured
GROUP BY 1, 2, 3
