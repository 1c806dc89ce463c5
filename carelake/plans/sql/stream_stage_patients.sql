SELECT * FROM stg_patients
