SELECT 'patients' AS table_name, patient_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM patients WHERE patient_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'visits', visit_id, CAST(count(*) AS BIGINT) FROM visits WHERE visit_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'lab_results', lab_result_id, CAST(count(*) AS BIGINT) FROM lab_results WHERE lab_result_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
