WITH steps AS (
    SELECT contact_center_id, wait_seconds, count(*) AS abandoned, (
        SELECT count(*) FROM queued_calls AS other
        WHERE other.contact_center_id IS NOT DISTINCT FROM call.contact_center_id
            AND other.wait_seconds >= call.wait_seconds
    ) AS waiting
    FROM queued_calls AS call
    WHERE outcome = 'abandoned'
    GROUP BY contact_center_id, wait_seconds
)
SELECT contact_center_id, wait_seconds, waiting, abandoned,
    product(1 - abandoned / waiting) OVER (
        PARTITION BY contact_center_id ORDER BY wait_seconds
    ) AS patient_share
FROM steps
