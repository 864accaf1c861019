WITH days AS (
    SELECT stat_date AS day FROM daily_stats
    UNION SELECT txn_ts::DATE FROM payments
    UNION SELECT detected_at::DATE FROM anomalies WHERE detected_at IS NOT NULL
), figures AS (
    SELECT day, stat_date,
        n_payments AS stored_payments,
        (SELECT count(*) FROM payments WHERE txn_ts::DATE = day) AS actual_payments,
        total_amount AS stored_amount,
        (SELECT coalesce(sum(amount), 0) FROM payments WHERE txn_ts::DATE = day)::DECIMAL(25, 2)
            AS actual_amount,
        n_anomalies AS stored_anomalies,
        (SELECT count(*) FROM anomalies WHERE detected_at::DATE = day) AS actual_anomalies
    FROM days LEFT JOIN daily_stats ON stat_date = day
)
SELECT * EXCLUDE (stat_date),
    CASE
        WHEN stat_date IS NULL THEN 'missing'
        WHEN stored_payments = actual_payments AND stored_amount = actual_amount
            AND stored_anomalies = actual_anomalies THEN 'current'
        ELSE 'stale'
    END AS verdict
FROM figures
