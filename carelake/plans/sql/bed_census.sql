, valid AS (
    SELECT * FROM admissions WHERE discharged_at IS NULL OR discharged_at >= admitted_at
), days AS (
    SELECT department, CAST(unnest(generate_series(first_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT department, min(CAST(admitted_at AS DATE)) AS first_day FROM valid GROUP BY department)
)
SELECT d.department, d.day,
    count(*) FILTER (v.admitted_at < d.day + INTERVAL 1 DAY AND (v.discharged_at IS NULL OR v.discharged_at >= d.day + INTERVAL 1 DAY)) AS occupied_beds,
    count(*) FILTER (CAST(v.admitted_at AS DATE) = d.day) AS admissions,
    count(*) FILTER (CAST(v.discharged_at AS DATE) = d.day) AS discharges
FROM days d JOIN valid v ON v.department IS NOT DISTINCT FROM d.department
GROUP BY d.department, d.day
HAVING occupied_beds > 0 OR admissions > 0 OR discharges > 0
