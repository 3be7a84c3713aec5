SELECT 'contact_centers' AS table_name, contact_center_id AS id, contact_center_name AS name,
    location AS detail
FROM contact_centers_filled
UNION ALL
SELECT 'service_categories', category_id, category_name, department FROM service_categories_filled
