SELECT 'patients' AS table_name, CAST((SELECT count(*) FROM patients) AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS distinct_rows,
    CAST((SELECT count(*) FROM patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows
UNION ALL SELECT 'visits', (SELECT count(*) FROM visits), (SELECT count(*) FROM (SELECT DISTINCT * FROM visits)),
    (SELECT count(*) FROM visits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visits))
UNION ALL SELECT 'lab_results', (SELECT count(*) FROM lab_results), (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results)),
    (SELECT count(*) FROM lab_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results))
UNION ALL SELECT 'patient_updates', (SELECT count(*) FROM patient_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_updates)),
    (SELECT count(*) FROM patient_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_updates))
UNION ALL SELECT 'visit_surveys', (SELECT count(*) FROM visit_surveys), (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_surveys)),
    (SELECT count(*) FROM visit_surveys) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_surveys))
