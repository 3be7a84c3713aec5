SELECT contact_center_id, date_trunc('hour', interaction_start) AS hour_start,
    count(*) AS interactions,
    count(*) FILTER (lower(channel) = 'phone') AS calls,
    count(*) FILTER (interaction_end IS NULL) AS sent_open
FROM interactions_changes
WHERE action = 'add' AND interaction_start IS NOT NULL
GROUP BY ALL
