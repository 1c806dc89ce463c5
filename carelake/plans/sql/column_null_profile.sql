SELECT 'patients' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value = '<null>') AS BIGINT) AS null_count,
    CAST(count(DISTINCT value) FILTER (WHERE value <> '<null>') AS BIGINT) AS distinct_count
FROM (UNPIVOT (SELECT coalesce('=' || COLUMNS(*)::VARCHAR, '<null>') FROM patients) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
UNION ALL
SELECT 'visits' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value = '<null>') AS BIGINT) AS null_count,
    CAST(count(DISTINCT value) FILTER (WHERE value <> '<null>') AS BIGINT) AS distinct_count
FROM (UNPIVOT (SELECT coalesce('=' || (COLUMNS(lambda c: c IN ('visit_cost', 'insurance_coverage', 'patient_payment')) + 0.0)::VARCHAR, '<null>'), coalesce('=' || COLUMNS(lambda c: c NOT IN ('visit_cost', 'insurance_coverage', 'patient_payment'))::VARCHAR, '<null>') FROM visits) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
UNION ALL
SELECT 'lab_results' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value = '<null>') AS BIGINT) AS null_count,
    CAST(count(DISTINCT value) FILTER (WHERE value <> '<null>') AS BIGINT) AS distinct_count
FROM (UNPIVOT (SELECT coalesce('=' || (COLUMNS(lambda c: c IN ('reference_range_min', 'reference_range_max')) + 0.0)::VARCHAR, '<null>'), coalesce('=' || COLUMNS(lambda c: c NOT IN ('reference_range_min', 'reference_range_max'))::VARCHAR, '<null>') FROM lab_results) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
UNION ALL
SELECT 'patient_updates' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value = '<null>') AS BIGINT) AS null_count,
    CAST(count(DISTINCT value) FILTER (WHERE value <> '<null>') AS BIGINT) AS distinct_count
FROM (UNPIVOT (SELECT coalesce('=' || COLUMNS(*)::VARCHAR, '<null>') FROM patient_updates) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
UNION ALL
SELECT 'visit_surveys' AS table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE value = '<null>') AS BIGINT) AS null_count,
    CAST(count(DISTINCT value) FILTER (WHERE value <> '<null>') AS BIGINT) AS distinct_count
FROM (UNPIVOT (SELECT coalesce('=' || (COLUMNS(lambda c: c IN ('satisfaction_score')) + 0.0)::VARCHAR, '<null>'), coalesce('=' || COLUMNS(lambda c: c NOT IN ('satisfaction_score'))::VARCHAR, '<null>') FROM visit_surveys) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
