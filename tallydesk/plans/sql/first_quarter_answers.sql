WITH quarter_report AS (SELECT * FROM report_runs WHERE run = 'first_quarter')
SELECT 'interactions_by_center' AS question, contact_center_name AS subject,
    sum(total_interactions)::DOUBLE AS value
FROM quarter_report WHERE contact_center_name IS NOT NULL GROUP BY 2
UNION ALL (
    SELECT 'busiest_month', month, sum(total_interactions)::DOUBLE
    FROM quarter_report WHERE month IS NOT NULL GROUP BY 2
    ORDER BY 3 DESC, 2 LIMIT 1
)
UNION ALL (
    SELECT 'longest_avg_call', contact_center_name,
        sum(total_call_duration) / nullif(sum(total_calls), 0)
    FROM quarter_report WHERE contact_center_name IS NOT NULL GROUP BY 2
    ORDER BY 3 DESC NULLS LAST, 2 LIMIT 1
)
