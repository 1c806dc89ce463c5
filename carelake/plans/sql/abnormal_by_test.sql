SELECT test_name, CAST(count(*) AS BIGINT) AS abnormal_results
FROM stg_lab_results WHERE is_abnormal GROUP BY test_name
