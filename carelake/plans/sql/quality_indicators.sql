, visit_side AS (
    SELECT department, CAST(date_trunc('month', visit_date) AS DATE) AS month,
        count(CASE WHEN follow_up_required THEN 1 END) AS required_followups,
        count(CASE WHEN follow_up_required AND follow_up_date IS NOT NULL THEN 1 END) AS scheduled_followups
    FROM stg_visits GROUP BY ALL
), lab_side AS (
    SELECT v.department, CAST(date_trunc('month', v.visit_date) AS DATE) AS month,
        count(*) AS lab_tests,
        count(CASE WHEN l.quality_control_passed THEN 1 END) AS qc_passed,
        count(CASE WHEN l.retest_required THEN 1 END) AS retests
    FROM stg_visits v JOIN stg_lab_results l ON v.visit_id = l.visit_id GROUP BY ALL
)
SELECT a.department, a.month,
    CAST(a.required_followups AS BIGINT) AS required_followups,
    CAST(a.scheduled_followups AS BIGINT) AS scheduled_followups,
    CASE WHEN a.required_followups > 0 THEN round(CAST(a.scheduled_followups AS DOUBLE) * 100 / a.required_followups, 2) END AS followup_compliance,
    CAST(coalesce(b.lab_tests, 0) AS BIGINT) AS lab_tests,
    CAST(coalesce(b.qc_passed, 0) AS BIGINT) AS qc_passed,
    CAST(coalesce(b.retests, 0) AS BIGINT) AS retests,
    CASE WHEN b.lab_tests > 0 THEN round(CAST(b.qc_passed AS DOUBLE) * 100 / b.lab_tests, 2) END AS qc_pass_rate,
    CASE WHEN b.lab_tests > 0 THEN round(CAST(b.retests AS DOUBLE) * 100 / b.lab_tests, 2) END AS retest_rate
FROM visit_side a LEFT JOIN lab_side b ON a.department IS NOT DISTINCT FROM b.department AND a.month = b.month
