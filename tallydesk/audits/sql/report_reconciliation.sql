WITH published AS (
    SELECT month, count(*) AS final_rows, count(*) - count(interaction_id) AS without_id
    FROM measured_runs
    WHERE run = 'all'
    GROUP BY month
),
shown AS (
    SELECT month, sum(total_interactions)::BIGINT AS reported,
        sum(IF(contact_center_name IS NULL, total_interactions, 0))::BIGINT AS without_center
    FROM report
    GROUP BY month
)
SELECT p.*, reported - final_rows + without_id AS multiplied, reported, without_center
FROM published p JOIN shown s ON s.month IS NOT DISTINCT FROM p.month
