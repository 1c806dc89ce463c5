, results AS (
    SELECT DISTINCT lab_result_id, lab_name, test_name, test_datetime FROM stg_lab_results
), final AS (
    SELECT lab_result_id, min(reported_at) AS reported_at FROM lab_reports WHERE report_status = 'Final' GROUP BY lab_result_id
)
SELECT lab_name, test_name, count(*) AS results, count(*) FILTER (reported_at IS NULL) AS unreported,
    quantile_disc(date_diff('second', test_datetime, reported_at), 0.5) / 3600.0 AS median_hours,
    quantile_disc(date_diff('second', test_datetime, reported_at), 0.9) / 3600.0 AS p90_hours
FROM results LEFT JOIN final USING (lab_result_id) GROUP BY lab_name, test_name
