WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT month_code AS as_of FROM interactions_log WHERE month_code IS NOT NULL)
    JOIN interactions_history ON file_name IS NULL OR month_code <= as_of
    QUALIFY place = max(place) OVER (PARTITION BY as_of, interaction_id)
        AND action IS DISTINCT FROM 'delete'
)
SELECT as_of,
    strftime(timezone('America/New_York', timezone('UTC', interaction_end)), '%Y-%m') AS month,
    count(*) AS interactions,
    count(*) FILTER (lower(channel) = 'phone') AS calls,
    coalesce(sum(call_duration_minutes), 0) AS minutes
FROM states
GROUP BY ALL
