SELECT contact_center_id, rating IS NOT NULL AS rated, count(*) AS calls,
    avg((delay_seconds > 0)::INT) AS delayed_share,
    median(delay_seconds::DOUBLE) AS median_delay_seconds
FROM measured
WHERE is_call AND delay_seconds IS NOT NULL
GROUP BY ALL
