SELECT base, quote, rate, collected_at, source,
    median(rate::DECIMAL(11, 7)) OVER (PARTITION BY base, quote, collected_at::DATE) AS median_rate
FROM fx_rates WHERE base IS NOT NULL AND quote IS NOT NULL
QUALIFY abs(rate - median_rate) > abs(median_rate) * 0.2
