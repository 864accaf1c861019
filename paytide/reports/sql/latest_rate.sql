SELECT coalesce(max(rate), 0.00167)::DECIMAL(10, 6) AS rate, max(collected_at) AS collected_at,
    count(*) = 0 AS is_default
FROM (
    SELECT * FROM fx_rates WHERE base = 'XOF' AND quote = 'USD'
    ORDER BY collected_at DESC, rate DESC LIMIT 1
)
