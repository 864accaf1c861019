-- uses: ingest/decoded_payments
SELECT msg_partition, msg_offset, reason, msg_value FROM decoded_payments WHERE reason IS NOT NULL
