SELECT (row_number() OVER (ORDER BY collected_at DESC, rate, source))::INT AS row_no,
    collected_at, rate, source
FROM fx_rates ORDER BY row_no LIMIT 10
