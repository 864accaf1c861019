-- uses: ingest/decoded_payments
SELECT * FROM decoded_payments
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY received_at, msg_partition, msg_offset
) = 1
