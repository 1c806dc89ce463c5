SELECT CAST(hour(visit_datetime) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS visits
FROM stg_visits WHERE visit_datetime IS NOT NULL GROUP BY 1
