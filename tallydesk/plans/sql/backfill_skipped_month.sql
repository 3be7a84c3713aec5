WITH placed AS (
    SELECT *,
        place = max(place) OVER keyed AS decides_now,
        place = max(place) FILTER (month_code IS DISTINCT FROM '202504') OVER keyed AS decided
    FROM interactions_history
    WINDOW keyed AS (PARTITION BY interaction_id)
)
SELECT interaction_id,
    max(CASE
        WHEN month_code IS DISTINCT FROM '202504' THEN 'superseded'
        WHEN action = 'delete' THEN 'deleted'
        ELSE 'upserted'
    END) FILTER (decides_now) AS outcome,
    count(*) FILTER (decided AND action IS DISTINCT FROM 'delete') AS rows_before,
    count(*) FILTER (decides_now AND action IS DISTINCT FROM 'delete') AS rows_after
FROM placed
GROUP BY interaction_id
HAVING bool_or(month_code = '202504')
