SELECT first_name, last_name, date_of_birth,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS distinct_ids, CAST(count(*) AS BIGINT) AS records
FROM stg_patients
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT patient_id) >= 2
