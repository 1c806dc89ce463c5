SELECT department, CAST(date_trunc('month', visit_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS visits,
    CAST(count(CASE WHEN visit_status = 'No-Show' THEN 1 END) AS BIGINT) AS no_shows,
    CAST(count(CASE WHEN visit_status = 'Cancelled' THEN 1 END) AS BIGINT) AS cancellations,
    round(CAST(count(CASE WHEN visit_status = 'No-Show' THEN 1 END) AS DOUBLE) * 100 / count(*), 2) AS no_show_rate
FROM stg_visits GROUP BY ALL
