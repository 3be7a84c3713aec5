SELECT month, contact_center_id,
    row_number() OVER (
        PARTITION BY month, contact_center_id
        ORDER BY category_id IS NULL, count(*) DESC, category_id
    )::INT AS position,
    category_id,
    (
        SELECT min(category_name) FROM service_categories_current s
        WHERE s.category_id = m.category_id
    ) AS category_name,
    count(*) AS interactions,
    count(*) / sum(count(*)) OVER (PARTITION BY month, contact_center_id) AS share
FROM measured m
GROUP BY month, contact_center_id, category_id
QUALIFY position <= 3 AND category_id IS NOT NULL
