SELECT month, department, count(*) AS interactions, count(rating) AS rated,
    count(rating) / count(*) AS response_rate, avg(rating) AS avg_rating,
    avg((rating >= 4)::INT) AS satisfied_share
FROM measured_runs LEFT JOIN service_categories_runs USING (run, category_id)
WHERE run = 'all'
GROUP BY ALL
