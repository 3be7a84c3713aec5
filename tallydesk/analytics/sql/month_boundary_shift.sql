SELECT strftime(interaction_end, '%Y-%m') AS utc_month, month AS local_month,
    coalesce(strftime(interaction_end, '%Y-%m') != month, false) AS shifted,
    count(*) AS interactions, count(*) FILTER (is_call) AS calls
FROM measured
GROUP BY ALL
