SELECT * FROM patient_updates
WHERE (SELECT max(updated_date) FROM patient_updates WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') IS NULL
   OR updated_date > (SELECT max(updated_date) FROM patient_updates WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00')
