SELECT DATE '2024-06-14' AS visit_date,
    CAST(count(CASE WHEN visit_type = 'Emergency' THEN 1 END) AS BIGINT) AS emergency_visits
FROM stg_visits WHERE visit_date = DATE '2024-06-14'
