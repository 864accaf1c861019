-- uses: reports/active_anomalies
SELECT (row_number() OVER (
    ORDER BY detected_at DESC NULLS FIRST,
        transaction_id, anomaly_type, description, amount, method, country, severity
))::INT AS row_no, *
FROM active_anomalies ORDER BY row_no LIMIT 20
