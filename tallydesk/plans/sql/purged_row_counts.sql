WITH delivered AS (
    SELECT 'interactions' AS table_name, NULL AS file_name, interaction_id, interaction_end
    FROM interactions_snapshot
    UNION ALL
    SELECT 'interactions_delta', file_name, interaction_id, interaction_end FROM interactions_log
    UNION ALL
    SELECT 'contact_log', NULL, interaction_id, NULL FROM contacts
),
expired AS (
    SELECT interaction_id AS expired_id FROM delivered
    GROUP BY interaction_id
    HAVING max(interaction_end) < TIMESTAMP '2025-01-01 05:00:00'
)
SELECT table_name, file_name, count(*) AS rows_before, count(*) - count(expired_id) AS rows_after,
    count(DISTINCT expired_id) AS purged_ids
FROM delivered LEFT JOIN expired ON interaction_id = expired_id
GROUP BY table_name, file_name
