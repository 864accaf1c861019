-- uses: ingest/decoded_rates
SELECT base, quote, last(rate ORDER BY collected_at, rate) AS rate,
    max(collected_at) AS collected_at, count(*) AS n_quotes
FROM decoded_rates WHERE reason IS NULL AND base IS NOT NULL AND quote IS NOT NULL
GROUP BY base, quote
