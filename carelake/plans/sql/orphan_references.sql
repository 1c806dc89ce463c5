SELECT 'visits' AS child_table, 'patient_id' AS column_name, visit_id AS record_id, patient_id AS missing_value
FROM visits c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'lab_results', 'patient_id', lab_result_id, patient_id
FROM lab_results c WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'lab_results', 'visit_id', lab_result_id, visit_id
FROM lab_results c WHERE visit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.visit_id = c.visit_id)
