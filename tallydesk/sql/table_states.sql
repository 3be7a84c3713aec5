-- One table from delivery to current rows. The words in braces are filled in per table.
{table}_snapshot AS (
    SELECT {typed} FROM {table}
),
{table}_log AS (
    SELECT {typed},
        CASE WHEN action NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
            THEN lower(regexp_replace(action, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        END AS action,
        file_name,
        nullif(regexp_extract(file_name, '_(\d\d\d\d\d\d)\.[^._]*$', 1), '') AS month_code
    FROM {table}_delta
),
{table}_changes AS (
    SELECT * FROM {table}_log WHERE action IN ('add', 'update', 'delete')
),
-- The place orders the steps: the snapshot, then each file's deletes, updates and adds.
{table}_history AS (
    SELECT *, dense_rank() OVER (
        ORDER BY file_name NULLS FIRST, list_position(['delete', 'update', 'add'], action)
    ) AS place
    FROM (SELECT * FROM {table}_snapshot UNION ALL BY NAME SELECT * FROM {table}_changes)
),
{table}_survivors AS (
    SELECT * EXCLUDE (month_code, place) FROM {table}_history
    QUALIFY place = max(place) OVER (PARTITION BY {key}) AND action IS DISTINCT FROM 'delete'
),
{table}_current AS (
    SELECT * EXCLUDE (action, file_name) FROM {table}_survivors
),
-- The same once per run, of all files or of the first quarter's, with blanks filled.
{table}_runs AS (
    SELECT * EXCLUDE (action, file_name, month_code, place, blank) REPLACE ({filled})
    FROM (
        SELECT *,
            CASE WHEN bool_or(action IN ('add', 'update')) OVER (PARTITION BY run)
                THEN 'Unknown'
            END AS blank
        FROM (
            SELECT 'all' AS run, * FROM {table}_history
            UNION ALL
            SELECT 'first_quarter', * FROM {table}_history
            WHERE file_name IS NULL OR month_code IN ('202502', '202503')
        )
        QUALIFY place = max(place) OVER (PARTITION BY run, {key})
            AND action IS DISTINCT FROM 'delete'
    )
),
{table}_filled AS (
    SELECT * EXCLUDE (run) FROM {table}_runs WHERE run = 'all'
)
