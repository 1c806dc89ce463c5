, v AS (SELECT * FROM stg_visits WHERE visit_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), l AS (SELECT * FROM stg_lab_results WHERE test_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), scores AS (SELECT v.department, strftime(v.visit_date, '%Y-%m') AS month, s.satisfaction_score FROM v JOIN visit_surveys s USING (visit_id)
)
SELECT 'Department Efficiency' AS chart, department AS item, round(CAST(100.0 * count(*) FILTER (visit_status = 'Completed') / count(*) AS DOUBLE), 2) AS value FROM v GROUP BY department
UNION ALL SELECT 'Average Length of Stay', department, avg(duration_minutes) / 1440 FROM v GROUP BY department
UNION ALL SELECT 'Patient Count by Department', department, count(DISTINCT patient_id) FROM v GROUP BY department
UNION ALL SELECT 'Patient Satisfaction', department, avg(satisfaction_score) FROM scores GROUP BY department
UNION ALL SELECT 'Patient Satisfaction Trend', month, avg(satisfaction_score) FROM scores GROUP BY month
UNION ALL SELECT 'Abnormal Results by Test Type', test_name, count(*) FROM l WHERE is_abnormal GROUP BY test_name
UNION ALL SELECT 'Lab Results Trend', CAST(test_date AS VARCHAR), count(*) FROM l GROUP BY test_date
UNION ALL SELECT 'Patient Count', NULL, count(DISTINCT patient_id) FROM v
UNION ALL SELECT 'Compliance Rate', NULL, round(CAST(100.0 * count(follow_up_date) / nullif(count(*), 0) AS DOUBLE), 2) FROM v WHERE follow_up_required
