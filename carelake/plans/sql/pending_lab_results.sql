SELECT CAST(count(*) AS BIGINT) AS pending_results FROM stg_lab_results WHERE result_value IS NULL
