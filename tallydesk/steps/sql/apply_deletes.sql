SELECT s.*
FROM interactions_snapshot s
ANTI JOIN (FROM interactions_changes WHERE action = 'delete') d
    ON d.interaction_id IS NOT DISTINCT FROM s.interaction_id
