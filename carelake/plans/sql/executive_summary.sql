SELECT (SELECT CAST(count(DISTINCT patient_id) AS BIGINT) FROM stg_patients) AS total_patients,
    CAST(count(*) AS BIGINT) AS total_visits, avg(duration_minutes) / 1440.0 AS avg_length_of_stay_days FROM stg_visits
