SELECT * FROM report
ORDER BY total_interactions DESC, month NULLS LAST, contact_center_name NULLS LAST,
    department NULLS LAST
LIMIT 1
