, valid AS (
    SELECT * FROM admissions WHERE patient_id IS NOT NULL AND (discharged_at IS NULL OR discharged_at >= admitted_at)
), begun AS (
    -- A stay begins with an admission that no other one reaches.
    SELECT DISTINCT a.patient_id, a.admitted_at AS begins FROM valid a
    WHERE NOT EXISTS (SELECT 1 FROM valid b WHERE b.patient_id = a.patient_id AND b.admitted_at < a.admitted_at
        AND (b.discharged_at IS NULL OR b.discharged_at >= a.admitted_at))
), stays AS (
    SELECT v.patient_id, b.begins,
        CASE WHEN bool_or(v.discharged_at IS NULL) THEN NULL ELSE max(v.discharged_at) END AS ends,
        max(struct_pack(at := v.discharged_at, id := v.admission_id, department := v.department)).department AS department
    FROM valid v ASOF JOIN begun b ON v.patient_id = b.patient_id AND v.admitted_at >= b.begins
    GROUP BY v.patient_id, b.begins
), entries AS (
    SELECT 'visit' AS kind, patient_id, visit_date AS day, visit_cost, NULL AS days, row_number() OVER () AS id FROM stg_visits
    UNION ALL
    SELECT 'stay', patient_id, CAST(begins AS DATE), NULL, date_diff('second', begins, ends) / 86400.0, -row_number() OVER () FROM stays WHERE ends IS NOT NULL
), typed AS (
    SELECT e.*, p.insurance_type FROM entries e
    LEFT JOIN insurance_periods p ON p.patient_id = e.patient_id AND e.day BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY p.valid_from DESC, p.period_id DESC) = 1
)
SELECT insurance_type, count(DISTINCT patient_id) FILTER (kind = 'visit') AS patients, count(*) FILTER (kind = 'visit') AS visits,
    sum(visit_cost) AS total_revenue, count(*) FILTER (kind = 'stay') AS stays, avg(days) AS avg_length_of_stay
FROM typed GROUP BY insurance_type
