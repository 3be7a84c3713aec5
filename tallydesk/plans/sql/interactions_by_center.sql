SELECT contact_center_name, sum(total_interactions)::BIGINT AS total_interactions
FROM report
WHERE contact_center_name IS NOT NULL
GROUP BY ALL
