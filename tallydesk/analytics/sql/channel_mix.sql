SELECT month, contact_center_id,
    count(*) FILTER (lower(channel) = 'phone') AS phone,
    count(*) FILTER (lower(channel) = 'web') AS web,
    count(*) FILTER (lower(channel) = 'email') AS email,
    count(*) FILTER (channel IS NULL OR lower(channel) NOT IN ('phone', 'web', 'email')) AS other,
    avg(is_call::INT) AS phone_share
FROM measured
GROUP BY ALL
