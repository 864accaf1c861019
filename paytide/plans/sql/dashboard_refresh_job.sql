-- uses: reports/day_kpis, reports/method_breakdown, reports/stats_history
SELECT panel, row_no::INT AS row_no, label, n, figure::DECIMAL(30, 6) AS figure
FROM (
    SELECT 'kpis', 1, '2024-01-15', n_payments, total_amount FROM day_kpis
    UNION ALL
    SELECT 'methods', row_number() OVER (ORDER BY n_payments DESC, method),
        method, n_payments, total_amount
    FROM method_breakdown
    UNION ALL
    SELECT 'anomalies',
        row_number() OVER (ORDER BY detected_at DESC NULLS FIRST, transaction_id, amount) AS place,
        transaction_id, NULL, amount
    FROM anomalies QUALIFY place <= 20
    UNION ALL
    SELECT 'stats', row_no, stat_date::VARCHAR, n_payments, total_amount FROM stats_history
    UNION ALL
    SELECT 'rates', row_number() OVER (ORDER BY collected_at DESC, source, rate) AS place,
        source, NULL, rate
    FROM fx_rates QUALIFY place <= 10
) AS panels (panel, row_no, label, n, figure)
