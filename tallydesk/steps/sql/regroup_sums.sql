SELECT month, sum(total_interactions)::BIGINT AS total_interactions,
    sum(total_calls)::BIGINT AS total_calls
FROM report
WHERE month IS NOT NULL
GROUP BY ALL
