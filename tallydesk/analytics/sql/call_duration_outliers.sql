SELECT interaction_id, contact_center_id, category_id, call_duration_minutes,
    q3 + 1.5 * (q3 - q1) AS fence, delay_seconds
FROM (
    SELECT *,
        quantile_cont(call_duration_minutes, 0.25) OVER (PARTITION BY category_id) AS q1,
        quantile_cont(call_duration_minutes, 0.75) OVER (PARTITION BY category_id) AS q3
    FROM measured
    WHERE is_call
)
WHERE call_duration_minutes > fence + 0.000001
