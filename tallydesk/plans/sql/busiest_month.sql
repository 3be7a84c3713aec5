SELECT month, sum(total_interactions)::BIGINT AS total_interactions
FROM report
WHERE month IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 1
