SELECT * FROM stg_visits
