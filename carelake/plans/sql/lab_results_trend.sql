SELECT test_date, CAST(count(*) AS BIGINT) AS results FROM stg_lab_results GROUP BY test_date
