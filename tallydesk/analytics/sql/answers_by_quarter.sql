WITH dated AS (
    SELECT *, month[1:4] || '-Q' || quarter((month || '-01')::DATE) AS quarter
    FROM report
    WHERE month IS NOT NULL
),
centers AS (
    SELECT quarter, contact_center_name AS subject, sum(total_interactions)::DOUBLE AS volume,
        sum(total_call_duration) / nullif(sum(total_calls), 0) AS average
    FROM dated
    WHERE contact_center_name IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT quarter, month AS subject, sum(total_interactions)::DOUBLE AS volume
    FROM dated
    GROUP BY ALL
)
SELECT quarter, 'interactions_by_center' AS question, subject, volume AS value FROM centers
UNION ALL
SELECT quarter, 'busiest_month', first(subject ORDER BY volume DESC, subject), max(volume)
FROM months
GROUP BY quarter
UNION ALL
SELECT quarter, 'longest_avg_call', first(subject ORDER BY average DESC NULLS LAST, subject),
    max(average)
FROM centers
GROUP BY quarter
