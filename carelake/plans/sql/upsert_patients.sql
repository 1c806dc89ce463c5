, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_date DESC, change_seq DESC) AS rn
        FROM patient_updates
    ) WHERE rn = 1
)
SELECT patient_id, first_name, last_name, date_of_birth, email, phone, address, city, state, zip_code, gender,
    blood_type, insurance_provider, emergency_contact_name, emergency_contact_phone, CAST(NULL AS TIMESTAMP) AS updated_date
FROM patients t WHERE NOT EXISTS (SELECT 1 FROM latest c WHERE c.patient_id = t.patient_id)
UNION ALL
SELECT patient_id, first_name, last_name, date_of_birth, email, phone, address, city, state, zip_code, gender,
    blood_type, insurance_provider, emergency_contact_name, emergency_contact_phone, updated_date
FROM latest
