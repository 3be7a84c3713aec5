SELECT * EXCLUDE (action, file_name, month_code, place)
FROM interactions_history
WHERE file_name IS NULL OR month_code = '202502'
QUALIFY place = max(place) OVER (PARTITION BY interaction_id) AND action IS DISTINCT FROM 'delete'
