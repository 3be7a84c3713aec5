WITH newest AS (SELECT max(month_code) AS code FROM interactions_log),
old_interactions AS (
    SELECT *, IF(bool_or(action IN ('add', 'update')) OVER (), 'Unknown', NULL) AS blank
    FROM interactions_history WHERE (month_code = (FROM newest)) IS NOT TRUE
    QUALIFY place = max(place) OVER (PARTITION BY interaction_id)
        AND action IS DISTINCT FROM 'delete'
),
old_centers AS (
    SELECT IF(bool_or(action IN ('add', 'update')) OVER (), 'Unknown', NULL) AS blank,
        coalesce(contact_center_id, blank) AS id, coalesce(contact_center_name, blank) AS label
    FROM contact_centers_history WHERE (month_code = (FROM newest)) IS NOT TRUE
    QUALIFY place = max(place) OVER (PARTITION BY contact_center_id)
        AND action IS DISTINCT FROM 'delete'
),
old_categories AS (
    SELECT IF(bool_or(action IN ('add', 'update')) OVER (), 'Unknown', NULL) AS blank,
        coalesce(category_id, blank) AS id, coalesce(department, blank) AS label
    FROM service_categories_history WHERE (month_code = (FROM newest)) IS NOT TRUE
    QUALIFY place = max(place) OVER (PARTITION BY category_id) AND action IS DISTINCT FROM 'delete'
),
old_repaired AS (
    SELECT *,
        IF(contact_center_id IN (SELECT id FROM old_centers), contact_center_id, 'Unknown')
            AS center,
        IF(category_id IN (SELECT id FROM old_categories), category_id, 'Unknown') AS category
    FROM old_interactions
),
old_report AS (
    SELECT
        strftime(timezone('America/New_York', timezone('UTC', interaction_end)), '%Y-%m') AS month,
        c.label AS contact_center_name,
        s.label AS department,
        count(coalesce(interaction_id, i.blank)) AS total_interactions,
        count(*) FILTER (lower(channel) = 'phone') AS total_calls,
        coalesce(sum(call_duration_minutes), 0) AS total_call_duration
    FROM old_repaired i
    LEFT JOIN old_centers c ON c.id = i.center
    LEFT JOIN old_categories s ON s.id = i.category
    GROUP BY ALL
),
changed AS (
    SELECT coalesce(month, '') AS month
    FROM (SELECT * FROM old_report UNION ALL SELECT * FROM report) sides
    GROUP BY sides.month, contact_center_name, department
    HAVING count(*) = 1
        OR min(total_interactions) != max(total_interactions)
        OR min(total_calls) != max(total_calls)
        OR max(total_call_duration) - min(total_call_duration) > 0.001
)
SELECT *, coalesce(month, '') IN (FROM changed) AS month_changed FROM report
