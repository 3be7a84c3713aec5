-- What spans tables: all change logs together, repaired interactions, measures and the report.
all_logs AS (
    SELECT 'agents' AS table_name, file_name, month_code, agent_id AS id, action FROM agents_log
    UNION ALL
    SELECT 'contact_centers', file_name, month_code, contact_center_id, action
    FROM contact_centers_log
    UNION ALL
    SELECT 'service_categories', file_name, month_code, category_id, action
    FROM service_categories_log
    UNION ALL
    SELECT 'interactions', file_name, month_code, interaction_id, action FROM interactions_log
),
final_runs AS (
    SELECT i.* REPLACE (
        coalesce(a.agent_id, 'Unknown') AS agent_id,
        coalesce(c.contact_center_id, 'Unknown') AS contact_center_id,
        coalesce(s.category_id, 'Unknown') AS category_id
    )
    FROM interactions_runs i
    LEFT JOIN (SELECT DISTINCT run, agent_id FROM agents_runs) a
        ON a.run = i.run AND a.agent_id = i.agent_id
    LEFT JOIN (SELECT DISTINCT run, contact_center_id FROM contact_centers_runs) c
        ON c.run = i.run AND c.contact_center_id = i.contact_center_id
    LEFT JOIN (SELECT DISTINCT run, category_id FROM service_categories_runs) s
        ON s.run = i.run AND s.category_id = i.category_id
),
interactions_final AS (
    SELECT * EXCLUDE (run) FROM final_runs WHERE run = 'all'
),
measured_runs AS (
    SELECT *,
        strftime(timezone('America/New_York', timezone('UTC', interaction_end)), '%Y-%m') AS month,
        timezone('America/New_York', timezone('UTC', interaction_start)) AS local_start,
        coalesce(lower(channel) = 'phone', false) AS is_call,
        date_diff('second', interaction_start, agent_resolution_timestamp) AS work_seconds,
        date_diff('second', agent_resolution_timestamp, interaction_end) AS delay_seconds,
        CASE WHEN satisfaction_rating BETWEEN 1 AND 5 THEN satisfaction_rating END AS rating
    FROM (SELECT * FROM final_runs UNION ALL SELECT 'current', * FROM interactions_current)
),
measured AS (
    SELECT * EXCLUDE (run) FROM measured_runs WHERE run = 'current'
),
named_calls AS (
    SELECT * FROM measured_runs
    LEFT JOIN contact_centers_runs USING (run, contact_center_id)
    WHERE run = 'all' AND is_call
),
labeled_runs AS (
    SELECT * FROM measured_runs
    LEFT JOIN contact_centers_runs USING (run, contact_center_id)
    LEFT JOIN service_categories_runs USING (run, category_id)
    WHERE run != 'current'
),
report_runs AS (
    SELECT run, month, contact_center_name, department,
        count(interaction_id) AS total_interactions,
        count(*) FILTER (is_call) AS total_calls,
        coalesce(sum(call_duration_minutes), 0) AS total_call_duration
    FROM labeled_runs
    GROUP BY ALL
),
report AS (
    SELECT * EXCLUDE (run) FROM report_runs WHERE run = 'all'
),
-- Every instant of the current interactions, with its local text.
local_texts AS (
    SELECT instant, strftime(clock, '%Y-%m-%d %H:%M:%S')
        || printf('%+03d:00', date_diff('hour', instant, clock)) AS shown
    FROM (
        SELECT DISTINCT instant, timezone('America/New_York', timezone('UTC', instant)) AS clock
        FROM (
            SELECT unnest(
                ["timestamp", interaction_start, agent_resolution_timestamp, interaction_end]
            ) AS instant
            FROM interactions_current
        )
    )
)
