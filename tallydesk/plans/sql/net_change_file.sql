WITH differing AS (
    (FROM interactions_snapshot EXCEPT ALL FROM interactions_current)
    UNION ALL
    (FROM interactions_current EXCEPT ALL FROM interactions_snapshot)
)
SELECT c.*,
    IF(EXISTS (
        FROM interactions_snapshot s WHERE s.interaction_id IS NOT DISTINCT FROM c.interaction_id
    ), 'update', 'add') AS action
FROM interactions_current c
SEMI JOIN differing d ON d.interaction_id IS NOT DISTINCT FROM c.interaction_id
UNION ALL BY NAME
SELECT DISTINCT s.interaction_id, 'delete' AS action
FROM interactions_snapshot s
ANTI JOIN interactions_current c ON s.interaction_id IS NOT DISTINCT FROM c.interaction_id
