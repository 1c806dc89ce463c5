SELECT patient_id, date_of_birth, age FROM stg_patients WHERE age < 0 OR age > 150
