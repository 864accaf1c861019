-- uses: reports/daily_mean_rate
SELECT (row_number() OVER (ORDER BY day))::INT AS row_no, *
FROM (SELECT * FROM daily_mean_rate ORDER BY day DESC LIMIT 5) ORDER BY row_no
