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
)
SELECT s.department, count(*) AS total_discharges, avg(date_diff('second', s.begins, s.ends)) / 86400 AS avg_length_of_stay,
    count(*) FILTER (EXISTS (SELECT 1 FROM stays n WHERE n.patient_id = s.patient_id AND n.begins > s.ends AND n.begins <= s.ends + INTERVAL 720 HOUR)) AS readmissions,
    round(CAST(100.0 * readmissions / total_discharges AS DOUBLE), 2) AS readmission_rate
FROM stays s WHERE s.ends IS NOT NULL GROUP BY s.department
