SELECT 'visits' AS table_name, 'visit_type' AS column_name, visit_type AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM visits WHERE visit_type NOT IN ('Emergency', 'Urgent', 'Routine', 'Follow-up') GROUP BY visit_type
UNION ALL SELECT 'visits', 'visit_status', visit_status, CAST(count(*) AS BIGINT)
FROM visits WHERE visit_status NOT IN ('Completed', 'Cancelled', 'Scheduled') GROUP BY visit_status
UNION ALL SELECT 'lab_results', 'test_type', test_type, CAST(count(*) AS BIGINT)
FROM lab_results WHERE test_type NOT IN ('Numeric', 'Text', 'Imaging') GROUP BY test_type
UNION ALL SELECT 'lab_results', 'result_interpretation', result_interpretation, CAST(count(*) AS BIGINT)
FROM lab_results WHERE result_interpretation NOT IN ('High', 'Elevated', 'Above Normal', 'Low', 'Decreased', 'Below Normal', 'Normal', 'Within Range')
GROUP BY result_interpretation
