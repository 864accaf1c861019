SELECT *, close_rate - lag(close_rate) OVER (PARTITION BY base, quote ORDER BY day) AS close_change
FROM (
    SELECT base, quote, collected_at::DATE AS day,
        first(rate ORDER BY collected_at, rate) AS open_rate,
        max(rate) AS high_rate, min(rate) AS low_rate,
        last(rate ORDER BY collected_at, rate) AS close_rate, count(*) AS n_quotes
    FROM fx_rates WHERE base IS NOT NULL AND quote IS NOT NULL GROUP BY base, quote, day
)
