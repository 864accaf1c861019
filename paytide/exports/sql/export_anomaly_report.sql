WITH today AS (SELECT * FROM anomalies WHERE detected_at::DATE = DATE '2024-01-15')
SELECT 'total' AS entry, '2024-01-15' AS label, count(*) AS n, NULL::DECIMAL(15, 2) AS amount
FROM today
UNION ALL
SELECT 'type', anomaly_type, count(*), NULL FROM today GROUP BY anomaly_type
UNION ALL
SELECT 'severity', severity, count(*), NULL FROM today WHERE severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT 'detail', transaction_id,
    row_number() OVER (ORDER BY detected_at DESC, transaction_id, amount), amount
FROM today
