SELECT department, CAST(count(*) AS BIGINT) AS visit_records,
    CAST(count(DISTINCT patient_id) AS BIGINT) AS patients FROM stg_visits GROUP BY department
