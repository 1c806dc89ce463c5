SELECT visit_id, 'coverage_exceeds_cost' AS rule FROM stg_visits WHERE insurance_coverage > visit_cost
UNION ALL SELECT visit_id, 'negative_cost' FROM stg_visits WHERE visit_cost < 0
UNION ALL SELECT visit_id, 'negative_duration' FROM stg_visits WHERE duration_minutes < 0
UNION ALL SELECT visit_id, 'followup_before_visit' FROM stg_visits WHERE follow_up_date < visit_date
