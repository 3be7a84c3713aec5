SELECT interaction_id, contact_center_id, rule
FROM (
    UNPIVOT (
        SELECT interaction_id, contact_center_id,
            agent_resolution_timestamp < interaction_start AS resolved_before_start,
            interaction_end < agent_resolution_timestamp AS ended_before_resolved,
            call_duration_minutes < 0 AS negative_duration,
            call_duration_minutes != 0 AND NOT is_call AS duration_without_call,
            is_call AND abs(
                call_duration_minutes * 60 - date_diff('second', interaction_start, interaction_end)
            ) > 60.5 AS duration_mismatch,
            satisfaction_rating NOT BETWEEN 1 AND 5 AS rating_out_of_range
        FROM measured
    )
    ON COLUMNS(* EXCLUDE (interaction_id, contact_center_id)) INTO NAME rule VALUE broken
)
WHERE broken
