WITH detected AS (SELECT * FROM anomalies WHERE detected_at::DATE = DATE '2024-01-15')
SELECT 'anomaly_type' AS facet, anomaly_type AS label, count(*) AS n_anomalies
FROM detected GROUP BY anomaly_type
UNION ALL
SELECT 'severity', severity, count(*) FROM detected WHERE severity IS NOT NULL GROUP BY severity
