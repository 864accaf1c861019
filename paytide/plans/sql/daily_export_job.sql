WITH days (day) AS (
    VALUES (DATE '2023-12-10'), (DATE '2024-01-15'), (DATE '2024-01-16')
), written AS (
    SELECT day, 'paiements' AS dataset, count(txn_ts) AS n_records, sum(amount) AS total
    FROM days LEFT JOIN payments ON txn_ts::DATE = day GROUP BY day
    UNION ALL
    SELECT day, 'anomalies', count(detected_at), sum(amount)
    FROM days LEFT JOIN anomalies ON detected_at::DATE = day GROUP BY day
    UNION ALL
    SELECT day, 'stats', 1, total_amount FROM days JOIN daily_stats ON stat_date = day
)
SELECT day, dataset, dataset || strftime(day, '/year=%Y/month=%m/day=%d') AS folder, n_records,
    total::DECIMAL(25, 2) AS total_amount
FROM written
