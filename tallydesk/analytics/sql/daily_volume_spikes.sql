WITH daily AS (
    SELECT contact_center_id, local_start::DATE AS start_date, count(*) AS interactions
    FROM measured
    WHERE local_start IS NOT NULL
    GROUP BY ALL
)
SELECT d.contact_center_id, d.start_date, d.interactions,
    coalesce(sum(e.interactions) FILTER (d.start_date - e.start_date IN (7, 14, 21, 28)), 0) / 4
        AS baseline
FROM daily d JOIN daily e ON e.contact_center_id IS NOT DISTINCT FROM d.contact_center_id
GROUP BY 1, 2, 3
HAVING d.start_date - min(e.start_date) >= 28
    AND d.interactions >= 10 AND d.interactions > 2 * baseline
