, listed AS (SELECT patient_id FROM patients WHERE state = 'WA' AND patient_id IS NOT NULL
), gone_visits AS (SELECT visit_id FROM visits WHERE patient_id IN (FROM listed) AND visit_id IS NOT NULL
), gone_results AS (
    SELECT lab_result_id FROM lab_results
    WHERE lab_result_id IS NOT NULL AND (patient_id IN (FROM listed) OR patient_id IS NULL AND visit_id IN (FROM gone_visits))
)
SELECT 'patients' AS table_name, count(*) AS rows_before, count(*) FILTER (patient_id IN (FROM listed)) AS rows_erased FROM patients
UNION ALL SELECT 'visits', count(*), count(*) FILTER (patient_id IN (FROM listed) OR patient_id IS NULL AND visit_id IN (FROM gone_visits)) FROM visits
UNION ALL SELECT 'lab_results', count(*), count(*) FILTER (patient_id IN (FROM listed)
    OR patient_id IS NULL AND (visit_id IN (FROM gone_visits) OR lab_result_id IN (FROM gone_results))) FROM lab_results
UNION ALL SELECT 'patient_updates', count(*), count(*) FILTER (patient_id IN (FROM listed)) FROM patient_updates
UNION ALL SELECT 'visit_surveys', count(*), count(*) FILTER (visit_id IN (FROM gone_visits)) FROM visit_surveys
UNION ALL SELECT 'admissions', count(*), count(*) FILTER (patient_id IN (FROM listed) OR patient_id IS NULL AND visit_id IN (FROM gone_visits)) FROM admissions
UNION ALL SELECT 'lab_reports', count(*), count(*) FILTER (lab_result_id IN (FROM gone_results)) FROM lab_reports
UNION ALL SELECT 'insurance_periods', count(*), count(*) FILTER (patient_id IN (FROM listed)) FROM insurance_periods
