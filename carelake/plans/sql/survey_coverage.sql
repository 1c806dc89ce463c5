SELECT department, CAST(date_trunc('month', visit_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS completed_visits,
    CAST(count(CASE WHEN EXISTS (SELECT 1 FROM visit_surveys s WHERE s.visit_id = v.visit_id) THEN 1 END) AS BIGINT) AS surveyed_visits,
    round(CAST(count(CASE WHEN EXISTS (SELECT 1 FROM visit_surveys s WHERE s.visit_id = v.visit_id) THEN 1 END) AS DOUBLE) * 100 / count(*), 2) AS coverage_percentage
FROM stg_visits v WHERE visit_status = 'Completed' GROUP BY ALL
