-- uses: ingest/decoded_rates
SELECT msg_partition, msg_offset, reason, msg_value FROM decoded_rates WHERE reason IS NOT NULL
