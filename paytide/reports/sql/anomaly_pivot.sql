SELECT anomaly_type,
    count(*) FILTER (severity = 'MEDIUM') AS n_medium,
    count(*) FILTER (severity = 'HIGH') AS n_high,
    count(*) FILTER (severity = 'CRITICAL') AS n_critical,
    count(*) FILTER (severity NOT IN ('MEDIUM', 'HIGH', 'CRITICAL')) AS n_other
FROM anomalies WHERE severity IS NOT NULL GROUP BY anomaly_type
