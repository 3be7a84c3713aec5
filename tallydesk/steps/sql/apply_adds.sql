SELECT * EXCLUDE (action, file_name, month_code, place)
FROM interactions_history
WHERE action IS NULL OR action = 'add'
QUALIFY place = max(place) OVER (PARTITION BY interaction_id)
