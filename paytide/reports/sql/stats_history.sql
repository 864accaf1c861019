SELECT (row_number() OVER (ORDER BY stat_date DESC))::INT AS row_no,
    stat_date, n_payments, total_amount, n_wave, n_orange, n_anomalies
FROM daily_stats ORDER BY row_no LIMIT 30
