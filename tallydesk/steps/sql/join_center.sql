SELECT interaction_id, contact_center_id, contact_center_name
FROM interactions_final LEFT JOIN contact_centers_filled USING (contact_center_id)
