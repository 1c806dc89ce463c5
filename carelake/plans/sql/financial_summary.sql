SELECT p.insurance_provider, CAST(count(*) AS BIGINT) AS visits, sum(v.visit_cost) AS total_revenue,
    sum(v.insurance_coverage) AS insurance_payments, sum(v.patient_payment) AS patient_payments,
    CASE WHEN sum(v.visit_cost) <> 0 THEN round(sum(v.insurance_coverage) * 100 / sum(v.visit_cost), 2) END AS covered_percentage
FROM stg_visits v JOIN stg_patients p ON v.patient_id = p.patient_id GROUP BY p.insurance_provider
