SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'lab_results', count(*) FROM lab_results
