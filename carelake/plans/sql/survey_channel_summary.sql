SELECT
    regexp_replace(lower(channel), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS channel,
    CAST(date_trunc('month', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS surveys,
    CAST(count(satisfaction_score) AS BIGINT) AS scored,
    avg(satisfaction_score) AS avg_satisfaction,
    CAST(count(CASE WHEN NOT satisfaction_score BETWEEN 1 AND 5 THEN 1 END) AS BIGINT) AS out_of_scale,
    CAST(count(CASE WHEN length(regexp_replace(comments, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0 THEN 1 END) AS BIGINT) AS commented
FROM visit_surveys GROUP BY 1, 2
