SELECT * REPLACE (
    (SELECT shown FROM local_texts WHERE instant = "timestamp") AS "timestamp",
    (SELECT shown FROM local_texts WHERE instant = interaction_start) AS interaction_start,
    (SELECT shown FROM local_texts WHERE instant = agent_resolution_timestamp)
        AS agent_resolution_timestamp,
    (SELECT shown FROM local_texts WHERE instant = interaction_end) AS interaction_end
)
FROM interactions_final
