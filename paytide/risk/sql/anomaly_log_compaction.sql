SELECT transaction_id, anomaly_type, count(*) AS n_rows,
    min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
    CASE
        WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL'
        WHEN bool_or(severity = 'HIGH') THEN 'HIGH'
        WHEN bool_or(severity = 'MEDIUM') THEN 'MEDIUM'
    END AS worst_severity,
    coalesce(bool_or(NOT resolved), false) AS is_open,
    transaction_id IN (SELECT transaction_id FROM payments) AS has_payment
FROM anomalies GROUP BY transaction_id, anomaly_type
