SELECT * FROM stg_lab_results
