SELECT interaction_id, category_id, department
FROM interactions_final LEFT JOIN service_categories_filled USING (category_id)
