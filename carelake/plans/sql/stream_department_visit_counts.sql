SELECT department, CAST(count(*) AS BIGINT) AS total_visits,
    CAST(count(CASE WHEN visit_status = 'Completed' THEN 1 END) AS BIGINT) AS completed_visits,
    CAST(count(CASE WHEN visit_type = 'Emergency' THEN 1 END) AS BIGINT) AS emergency_visits,
    sum(visit_cost) AS total_revenue
FROM stg_visits GROUP BY department
