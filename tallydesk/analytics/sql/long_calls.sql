WITH upper_quartile AS (SELECT quantile_cont(call_duration_minutes, 0.75) FROM measured WHERE is_call)
SELECT contact_center_name, count(*) AS calls,
    count(*) FILTER (call_duration_minutes > (FROM upper_quartile)) AS long_calls,
    (FROM upper_quartile) AS threshold
FROM named_calls
GROUP BY contact_center_name
