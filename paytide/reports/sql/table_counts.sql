SELECT 'payments' AS table_name, count(*) AS n_rows FROM payments
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'fx_rates', count(*) FROM fx_rates
UNION ALL SELECT 'anomalies', count(*) FROM anomalies
