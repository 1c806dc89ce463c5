SELECT visit_id, department, visit_date, follow_up_date,
    CAST(follow_up_date - visit_date AS BIGINT) AS lead_days
FROM stg_visits WHERE follow_up_date IS NOT NULL
