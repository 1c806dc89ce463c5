SELECT gender, CAST(count(*) AS BIGINT) AS patients FROM stg_patients GROUP BY gender
