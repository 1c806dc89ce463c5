SELECT test_name, CAST(date_trunc('month', test_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS results,
    CAST(count(is_abnormal) AS BIGINT) AS assessed,
    CAST(count(CASE WHEN is_abnormal THEN 1 END) AS BIGINT) AS abnormal,
    round(CAST(count(CASE WHEN is_abnormal THEN 1 END) AS DOUBLE) * 100 / count(*), 2) AS abnormal_percentage
FROM stg_lab_results GROUP BY ALL
