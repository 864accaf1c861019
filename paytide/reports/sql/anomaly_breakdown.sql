SELECT anomaly_type, severity, count(*) AS n_anomalies
FROM anomalies GROUP BY anomaly_type, severity ORDER BY n_anomalies DESC, anomaly_type, severity
