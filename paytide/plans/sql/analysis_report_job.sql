-- uses: reports/global_stats, reports/method_breakdown, reports/daily_trend
-- uses: reports/anomaly_breakdown, reports/category_summary
-- uses: reports/stored_facts as facts, reports/day_measures
SELECT section, label, detail, n, figure::DECIMAL(30, 6) AS figure
FROM (
    SELECT 'totals', 'all', NULL::VARCHAR, n_payments, total_amount FROM global_stats
    UNION ALL SELECT 'methods', method, NULL, n_payments, total_amount FROM method_breakdown
    UNION ALL SELECT 'trend', day::VARCHAR, NULL, n_payments, total_amount FROM daily_trend
    UNION ALL SELECT 'anomalies', anomaly_type, severity, n_anomalies, NULL FROM anomaly_breakdown
    UNION ALL SELECT 'categories', category, NULL, n_products, mean_price_xof FROM category_summary
    UNION ALL
    SELECT 'rates', stat_date::VARCHAR, NULL, count(*), mean_rate
    FROM day_measures JOIN fx_rates ON collected_at::DATE = stat_date GROUP BY stat_date, mean_rate
) AS sections (section, label, detail, n, figure)
