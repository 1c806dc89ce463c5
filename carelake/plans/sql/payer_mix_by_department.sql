, mix AS (
    SELECT v.department, p.insurance_provider, count(*) AS visits, sum(v.visit_cost) AS revenue
    FROM stg_visits v JOIN stg_patients p ON v.patient_id = p.patient_id
    GROUP BY v.department, p.insurance_provider
)
SELECT department, insurance_provider, CAST(visits AS BIGINT) AS visits, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY department) <> 0
         THEN round(revenue * 100 / sum(revenue) OVER (PARTITION BY department), 2) END AS revenue_share
FROM mix
