SELECT collected_at::DATE AS day, avg(rate) AS mean_rate FROM fx_rates GROUP BY day ORDER BY day
