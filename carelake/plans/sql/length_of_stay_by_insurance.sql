, per_provider AS (
    SELECT p.insurance_provider, CAST(count(*) AS BIGINT) AS visits, avg(v.duration_minutes) / 1440.0 AS avg_length_of_stay_days
    FROM stg_visits v JOIN stg_patients p ON v.patient_id = p.patient_id GROUP BY p.insurance_provider
)
SELECT CAST(row_number() OVER (ORDER BY avg_length_of_stay_days DESC NULLS LAST, insurance_provider ASC NULLS LAST) AS BIGINT) AS position,
    insurance_provider, visits, avg_length_of_stay_days FROM per_provider
