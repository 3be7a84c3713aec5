WITH coded AS (SELECT *, coalesce(replace(month, '-', ''), '') AS code FROM measured),
codes AS (SELECT DISTINCT code FROM coded),
centers AS (
    SELECT code, contact_center_id, contact_center_name
    FROM codes JOIN contact_centers_history ON file_name IS NULL OR month_code <= code
    QUALIFY place = max(place) OVER (PARTITION BY code, contact_center_id)
        AND action IS DISTINCT FROM 'delete'
),
categories AS (
    SELECT code, category_id, department
    FROM codes JOIN service_categories_history ON file_name IS NULL OR month_code <= code
    QUALIFY place = max(place) OVER (PARTITION BY code, category_id)
        AND action IS DISTINCT FROM 'delete'
)
SELECT month, contact_center_name, department,
    count(*) AS total_interactions,
    count(*) FILTER (is_call) AS total_calls,
    coalesce(sum(call_duration_minutes), 0) AS total_call_duration
FROM coded
LEFT JOIN centers USING (code, contact_center_id)
LEFT JOIN categories USING (code, category_id)
GROUP BY ALL
