WITH winners AS (
    SELECT * FROM agents_history
    QUALIFY place = max(place) OVER (PARTITION BY agent_id, file_name)
        AND action IS DISTINCT FROM 'delete'
)
SELECT *, valid_to_file IS NULL AS is_current
FROM (
    SELECT agent_id,
        dense_rank() OVER (PARTITION BY agent_id ORDER BY place)::INT AS version,
        full_name, contact_center_id, hire_date, category_id,
        file_name AS valid_from_file,
        (
            SELECT min(c.file_name) FROM agents_changes c
            WHERE c.agent_id IS NOT DISTINCT FROM w.agent_id
                AND c.file_name > coalesce(w.file_name, '')
        ) AS valid_to_file
    FROM winners w
)
