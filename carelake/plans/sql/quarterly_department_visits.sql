SELECT department, 'Q' || quarter(visit_date) || ' ' || lpad(CAST(year(visit_date) AS VARCHAR), 4, '0') AS quarter,
    CAST(count(*) AS BIGINT) AS visits, sum(visit_cost) AS revenue
FROM stg_visits GROUP BY ALL
