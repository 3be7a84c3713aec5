SELECT action AS delivered,
    CASE WHEN action NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
        THEN lower(regexp_replace(action, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    END AS normalized,
    count(*) AS row_count
FROM (
    SELECT action FROM agents_delta
    UNION ALL SELECT action FROM contact_centers_delta
    UNION ALL SELECT action FROM service_categories_delta
    UNION ALL SELECT action FROM interactions_delta
)
GROUP BY ALL
