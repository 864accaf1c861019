-- uses: ingest/decoded_rates
SELECT * FROM fx_rates
UNION ALL
SELECT base, quote, rate, collected_at, source FROM decoded_rates WHERE reason IS NULL
