SELECT v.department, CAST(count(*) AS BIGINT) AS surveys,
    CAST(count(s.satisfaction_score) AS BIGINT) AS scored, avg(s.satisfaction_score) AS avg_satisfaction
FROM visit_surveys s JOIN stg_visits v ON s.visit_id = v.visit_id GROUP BY v.department
