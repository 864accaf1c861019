SELECT (row_number() OVER (
    ORDER BY detected_at DESC NULLS FIRST, transaction_id, anomaly_type, severity, amount, country
))::INT AS row_no, transaction_id, anomaly_type, severity, amount, country, detected_at
FROM anomalies ORDER BY row_no LIMIT 20
