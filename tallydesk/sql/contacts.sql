-- The switchboard's log, typed, and its calls that were answered or abandoned after a known wait.
contacts AS (
    SELECT {typed} FROM contact_log
),
queued_calls AS (
    SELECT contact_center_id, queued_at, lower(outcome) AS outcome,
        date_diff('second', queued_at, left_queue_at) AS wait_seconds
    FROM contacts
    WHERE lower(outcome) IN ('answered', 'abandoned') AND left_queue_at >= queued_at
)
