WITH parts AS (
    SELECT file_name, interaction_end AS delivered,
        regexp_extract(
            interaction_end,
            '^ *(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-]\d\d:\d\d))? *$',
            ['clock', 'ahead']
        ) AS part
    FROM interactions_delta
)
SELECT file_name, delivered,
    try_cast(part.clock AS TIMESTAMP)
        - (coalesce(nullif(part.ahead, ''), '00:00').ltrim('+') || ':00')::INTERVAL AS instant
FROM parts
