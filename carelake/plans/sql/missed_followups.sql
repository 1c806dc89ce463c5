, latest AS (
    SELECT * FROM stg_visits WHERE visit_status = 'Completed' AND visit_date < DATE '2025-01-01'
    QUALIFY visit_date = max(visit_date) OVER (PARTITION BY patient_id, department)
)
SELECT patient_id, department, min(visit_date) AS last_visit_date, min(follow_up_date) AS due_date, DATE '2025-01-01' - min(follow_up_date) AS days_overdue
FROM latest WHERE follow_up_required GROUP BY patient_id, department
HAVING coalesce(max(follow_up_date) < DATE '2025-01-01', true)
