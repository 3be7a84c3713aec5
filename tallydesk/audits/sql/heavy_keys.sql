SELECT column_name, id, count(*) AS estimated_rows,
    (SELECT count(*) FROM interactions_delta) AS total_rows
FROM (
    UNPIVOT interactions_log
    ON agent_id, contact_center_id, category_id INTO NAME column_name VALUE id
)
GROUP BY column_name, id
HAVING 50 * count(*) >= (SELECT count(*) FROM interactions_delta)
