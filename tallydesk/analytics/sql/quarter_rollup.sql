SELECT
    CASE grouping(quarter, contact_center_name, department)
        WHEN 0 THEN 'department' WHEN 1 THEN 'center' WHEN 3 THEN 'quarter' ELSE 'total'
    END AS level,
    quarter, contact_center_name, department,
    sum(total_interactions)::BIGINT AS total_interactions,
    sum(total_calls)::BIGINT AS total_calls,
    sum(total_call_duration) AS total_call_duration
FROM (SELECT *, left(month, 4) || '-Q' || quarter((month || '-01')::DATE) AS quarter FROM report)
GROUP BY ROLLUP (quarter, contact_center_name, department)
HAVING count(*) > 0
