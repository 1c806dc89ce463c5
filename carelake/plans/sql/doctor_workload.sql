SELECT doctor_name, department, CAST(count(*) AS BIGINT) AS visits,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
    CAST(count(CASE WHEN visit_status = 'Completed' THEN 1 END) AS BIGINT) AS completed_visits,
    avg(duration_minutes) AS avg_visit_duration
FROM stg_visits GROUP BY ALL
