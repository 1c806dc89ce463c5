SELECT CAST(floor(age / 1) * 1 AS BIGINT) AS age_bucket, CAST(count(*) AS BIGINT) AS patients
FROM stg_patients WHERE age IS NOT NULL GROUP BY 1
