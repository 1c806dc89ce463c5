, ordered AS (
    SELECT patient_id, visit_date,
        CASE WHEN lag(visit_date) OVER w IS NULL OR visit_date - lag(visit_date) OVER w > 30 THEN 1 ELSE 0 END AS starts
    FROM stg_visits WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date)
), numbered AS (
    SELECT patient_id, visit_date,
        sum(starts) OVER (PARTITION BY patient_id ORDER BY visit_date, starts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_number
    FROM ordered
)
SELECT patient_id, CAST(episode_number AS BIGINT) AS episode_number, min(visit_date) AS episode_start,
    max(visit_date) AS episode_end, CAST(count(*) AS BIGINT) AS visits
FROM numbered GROUP BY patient_id, episode_number
