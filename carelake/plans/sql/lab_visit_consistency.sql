SELECT l.lab_result_id, l.visit_id, 'patient_mismatch' AS issue
FROM stg_lab_results l JOIN stg_visits v ON l.visit_id = v.visit_id WHERE l.patient_id <> v.patient_id
UNION ALL
SELECT l.lab_result_id, l.visit_id, 'test_before_visit'
FROM stg_lab_results l JOIN stg_visits v ON l.visit_id = v.visit_id WHERE l.test_date < v.visit_date
