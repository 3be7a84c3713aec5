WITH dated AS (
    SELECT action, month_code,
        timezone('America/New_York', timezone('UTC', interaction_end)) AS ended
    FROM interactions_changes
    WHERE action != 'delete' AND month_code IS NOT NULL AND interaction_end IS NOT NULL
),
counted AS (
    SELECT action,
        (12 * (month_code[1:4]::INT - year(ended)) + month_code[5:6]::INT - month(ended))::INT
            AS months_late,
        count(*) AS changes
    FROM dated
    GROUP BY ALL
)
SELECT *,
    sum(changes) OVER (PARTITION BY action ORDER BY months_late)
        / sum(changes) OVER (PARTITION BY action) AS cumulative_share
FROM counted
