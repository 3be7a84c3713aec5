WITH reported AS (
    SELECT contact_center_name, (month || '-01')::TIMESTAMP AS start,
        sum(total_interactions) AS volume
    FROM report
    WHERE month IS NOT NULL AND contact_center_name IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT contact_center_name,
        unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
    FROM reported
    GROUP BY contact_center_name
)
SELECT contact_center_name, strftime(start, '%Y-%m') AS month,
    coalesce(volume, 0)::BIGINT AS interactions,
    lag(interactions) OVER (PARTITION BY contact_center_name ORDER BY start)
        AS previous_interactions,
    (interactions - previous_interactions) / nullif(previous_interactions, 0) AS growth,
    (sum(interactions) OVER (PARTITION BY contact_center_name, year(start) ORDER BY start))::BIGINT
        AS year_to_date
FROM calendar LEFT JOIN reported USING (contact_center_name, start)
