SELECT department, CAST(count(*) AS BIGINT) AS total_discharges,
    CAST(count(CASE WHEN readmitted THEN 1 END) AS BIGINT) AS readmissions,
    round(CAST(count(CASE WHEN readmitted THEN 1 END) AS DOUBLE) * 100 / count(*), 2) AS readmission_rate
FROM readmission_flags GROUP BY department
