WITH attributed AS (
    SELECT *, (
        SELECT min(customer_id) FROM contacts WHERE contacts.interaction_id = measured.interaction_id
    ) AS customer_id
    FROM measured
),
flagged AS (
    SELECT month, contact_center_id,
        customer_id IS NOT NULL AND interaction_end + INTERVAL 168 HOUR <= (
            SELECT max(interaction_start) FROM measured
        ) AS is_judged,
        EXISTS (
            SELECT * FROM attributed AS later
            WHERE later.customer_id = own.customer_id AND later.interaction_id != own.interaction_id
                AND later.interaction_start > own.interaction_end
                AND later.interaction_start <= own.interaction_end + INTERVAL 168 HOUR
        ) AS has_return
    FROM attributed AS own
)
SELECT month, contact_center_id, count(*) AS interactions,
    count(*) FILTER (is_judged) AS judged,
    count(*) FILTER (is_judged AND has_return) AS returned,
    (judged - returned) / nullif(judged, 0) AS resolution_rate
FROM flagged
GROUP BY month, contact_center_id
