SELECT table_name, day, count(*) AS n_rows
FROM (
    SELECT 'payments' AS table_name, txn_ts::DATE AS day FROM payments
    UNION ALL SELECT 'anomalies', detected_at::DATE FROM anomalies
    UNION ALL SELECT 'fx_rates', collected_at::DATE FROM fx_rates
    UNION ALL SELECT 'products', NULL FROM products
    UNION ALL SELECT 'daily_stats', NULL FROM daily_stats
)
GROUP BY table_name, day
