SELECT txn_ts::DATE AS day, amount, method, NULL::INT AS anomaly, NULL::DECIMAL(10, 6) AS rate
FROM payments
UNION ALL SELECT detected_at::DATE, NULL, NULL, 1, NULL FROM anomalies
UNION ALL SELECT collected_at::DATE, NULL, NULL, NULL, rate FROM fx_rates
