WITH applied AS (
    SELECT * FROM interactions_history
    QUALIFY place = max(place) OVER (PARTITION BY interaction_id, file_name)
),
newest AS (
    SELECT interaction_id, file_name AS newest_file, action AS newest_action,
        "timestamp" AS newest_timestamp
    FROM applied
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id ORDER BY "timestamp" DESC NULLS LAST, place DESC
    ) = 1
),
kept AS (
    SELECT interaction_id, file_name AS kept_file, action AS kept_action,
        "timestamp" AS kept_timestamp
    FROM applied
    QUALIFY row_number() OVER (
        PARTITION BY interaction_id ORDER BY place DESC, "timestamp" DESC NULLS LAST
    ) = 1
)
SELECT * FROM kept JOIN newest USING (interaction_id)
WHERE kept_timestamp < newest_timestamp
    AND (kept_action IS DISTINCT FROM 'delete' OR newest_action IS DISTINCT FROM 'delete')
