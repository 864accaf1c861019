-- uses: ingest/decoded_rates
SELECT received_at, msg_partition, msg_offset, base, quote, rate, collected_at, source
FROM decoded_rates WHERE reason IS NULL
