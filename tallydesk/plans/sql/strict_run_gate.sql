WITH lists (month_list, codes) AS (
    VALUES ('202502, 202503', ['202502', '202503']), ('202507', ['202507']), ('', NULL)
),
judged AS (
    SELECT *, (action IN ('add', 'update', 'delete')) IS NOT TRUE AS invalid,
        list_position(
            ['agents', 'contact_centers', 'service_categories', 'interactions'], table_name
        ) AS turn
    FROM all_logs
),
checked AS (
    SELECT month_list,
        count(DISTINCT table_name || '/' || file_name) AS selected_files,
        count(*) FILTER (invalid) AS invalid_rows,
        first(file_name ORDER BY turn, file_name) FILTER (invalid) AS first_bad_file
    FROM lists LEFT JOIN judged ON codes IS NULL OR list_contains(codes, month_code)
    GROUP BY ALL
),
written AS (
    SELECT month_list
    FROM lists JOIN interactions_history
        ON codes IS NULL OR file_name IS NULL OR list_contains(codes, month_code)
    QUALIFY place = max(place) OVER (PARTITION BY month_list, interaction_id)
        AND action IS DISTINCT FROM 'delete'
)
SELECT month_list, selected_files, invalid_rows,
    IF(invalid_rows > 0, 'refused', 'published') AS status,
    first_bad_file,
    IF(invalid_rows > 0, NULL, (SELECT count(*) FROM written w WHERE w.month_list = c.month_list))
        AS final_interactions
FROM checked c
