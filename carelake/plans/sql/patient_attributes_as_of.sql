, per_batch AS (
    SELECT * FROM (
        SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS batch_day,
            row_number() OVER (PARTITION BY patient_id, CAST(timezone('UTC', received_at) AS DATE)
                               ORDER BY updated_date DESC, change_seq DESC) AS rn
        FROM patient_updates
    ) WHERE rn = 1
), accepted AS (
    SELECT * FROM (
        SELECT *, max(updated_date) OVER (PARTITION BY patient_id ORDER BY batch_day
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
        FROM per_batch
    ) WHERE earlier_max IS NULL OR updated_date > earlier_max
), history AS (
    SELECT patient_id, first_name, last_name, date_of_birth, email, phone, address, city, state, zip_code, gender,
        blood_type, insurance_provider, emergency_contact_name, emergency_contact_phone,
        updated_date AS valid_from,
        lead(updated_date) OVER (PARTITION BY patient_id ORDER BY updated_date) AS valid_to
    FROM accepted
)
SELECT patient_id, first_name, last_name, date_of_birth, email, phone, address, city, state, zip_code, gender,
    blood_type, insurance_provider, emergency_contact_name, emergency_contact_phone, valid_from
FROM history
WHERE valid_from <= TIMESTAMP '2022-06-30 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2022-06-30 00:00:00' < valid_to)
