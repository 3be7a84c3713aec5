SELECT coalesce(o.month, n.month) AS month,
    coalesce(o.contact_center_name, n.contact_center_name) AS contact_center_name,
    coalesce(o.department, n.department) AS department,
    CASE WHEN o.run IS NULL THEN 'new' WHEN n.run IS NULL THEN 'gone' ELSE 'changed' END AS status,
    o.total_interactions AS old_interactions, n.total_interactions AS new_interactions,
    o.total_calls AS old_calls, n.total_calls AS new_calls,
    o.total_call_duration AS old_duration, n.total_call_duration AS new_duration
FROM (FROM report_runs WHERE run = 'first_quarter') o
FULL JOIN (FROM report_runs WHERE run = 'all') n
    ON o.month IS NOT DISTINCT FROM n.month
    AND o.contact_center_name IS NOT DISTINCT FROM n.contact_center_name
    AND o.department IS NOT DISTINCT FROM n.department
WHERE o.total_interactions IS DISTINCT FROM n.total_interactions
    OR o.total_calls != n.total_calls
    OR abs(o.total_call_duration - n.total_call_duration) > 0.001
