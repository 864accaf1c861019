SELECT 'batch' AS dataset, day AS stat_date, (s.stat_date IS NOT NULL)::INT AS n_records,
    s.* EXCLUDE (stat_date)
FROM (
    SELECT unnest(generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_stats
) LEFT JOIN daily_stats s ON s.stat_date = day
UNION ALL
SELECT 'stats', stat_date, 1, * EXCLUDE (stat_date) FROM daily_stats
