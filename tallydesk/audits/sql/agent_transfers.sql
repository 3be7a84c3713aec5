WITH touched AS (SELECT DISTINCT file_name AS file, agent_id FROM agents_changes),
states AS (
    SELECT *
    FROM (SELECT *, unnest([false, true]) AS is_after FROM touched)
    JOIN agents_history USING (agent_id)
    WHERE coalesce(file_name, '') < file OR (is_after AND file_name = file)
    QUALIFY place = max(place) OVER (PARTITION BY file, agent_id, is_after)
        AND action IS DISTINCT FROM 'delete'
),
moves AS (
    SELECT file AS file_name,
        min(contact_center_id) FILTER (NOT is_after) AS from_center,
        min(contact_center_id) FILTER (is_after) AS to_center
    FROM states
    GROUP BY file, agent_id
)
SELECT *, count(*) AS agents FROM moves WHERE from_center IS DISTINCT FROM to_center GROUP BY ALL
