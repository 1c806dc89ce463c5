SELECT visit_id,
    CASE WHEN visit_cost IS NOT NULL THEN '$' || printf('%.2f', round(visit_cost, 2) + 0.0) END AS visit_cost_label,
    CASE WHEN insurance_coverage IS NOT NULL THEN '$' || printf('%.2f', round(insurance_coverage, 2) + 0.0) END AS coverage_label,
    CASE WHEN patient_payment IS NOT NULL THEN '$' || printf('%.2f', round(patient_payment, 2) + 0.0) END AS payment_label
FROM stg_visits
