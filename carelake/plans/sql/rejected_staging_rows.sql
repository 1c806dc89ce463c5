SELECT 'patients' AS table_name, patient_id AS record_id, 'patient_id' AS missing FROM patients WHERE patient_id IS NULL
UNION ALL SELECT 'visits', visit_id, concat_ws(',', CASE WHEN visit_id IS NULL THEN 'visit_id' END,
    CASE WHEN patient_id IS NULL THEN 'patient_id' END, CASE WHEN visit_date IS NULL THEN 'visit_date' END)
FROM visits WHERE visit_id IS NULL OR patient_id IS NULL OR visit_date IS NULL
UNION ALL SELECT 'lab_results', lab_result_id, concat_ws(',', CASE WHEN lab_result_id IS NULL THEN 'lab_result_id' END,
    CASE WHEN patient_id IS NULL THEN 'patient_id' END, CASE WHEN test_date IS NULL THEN 'test_date' END)
FROM lab_results WHERE lab_result_id IS NULL OR patient_id IS NULL OR test_date IS NULL
