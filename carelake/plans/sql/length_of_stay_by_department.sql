SELECT department, CAST(count(*) AS BIGINT) AS visits,
    avg(duration_minutes) / 1440.0 AS avg_length_of_stay_days FROM stg_visits GROUP BY department
