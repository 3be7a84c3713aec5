SELECT contact_center_name, count(*) AS calls, count(delay_seconds) AS timed_calls,
    count(*) FILTER (delay_seconds > 0) AS delayed_calls,
    avg(delay_seconds / 60) FILTER (delay_seconds > 0) AS avg_delay_minutes
FROM named_calls
GROUP BY ALL
