-- uses: reports/day_measures
SELECT fresh.*, if(s.stat_date IS NULL, TIMESTAMP '2024-01-16 02:00:00', s.created_at) AS created_at
FROM day_measures fresh LEFT JOIN daily_stats s ON s.stat_date = fresh.stat_date
UNION ALL
SELECT * FROM daily_stats WHERE stat_date NOT IN (SELECT stat_date FROM day_measures)
