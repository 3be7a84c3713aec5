SELECT contact_center_id, count(*) AS interactions,
    count(*) FILTER (NOT is_known) AS unknown_agent,
    count(*) FILTER (is_known AND NOT at_home) AS other_center,
    count(*) FILTER (is_known AND NOT in_specialty) AS other_category
FROM (
    SELECT contact_center_id,
        EXISTS (FROM agents_current a WHERE a.agent_id = i.agent_id) AS is_known,
        EXISTS (
            FROM agents_current a
            WHERE a.agent_id = i.agent_id AND a.contact_center_id = i.contact_center_id
        ) AS at_home,
        EXISTS (
            FROM agents_current a WHERE a.agent_id = i.agent_id AND a.category_id = i.category_id
        ) AS in_specialty
    FROM interactions_current i
)
GROUP BY ALL
