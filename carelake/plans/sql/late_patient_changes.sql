, changes AS (SELECT DISTINCT * FROM patient_updates)
SELECT c.change_seq, c.patient_id, c.updated_date, c.received_at,
    CAST(trunc(epoch_us(c.received_at) - epoch_us(CAST(c.updated_date AS TIMESTAMP))) // 86400000000 AS BIGINT) AS delay_days
FROM changes c
WHERE EXISTS (SELECT 1 FROM changes o WHERE o.patient_id = c.patient_id
              AND o.updated_date > c.updated_date AND o.received_at < c.received_at)
