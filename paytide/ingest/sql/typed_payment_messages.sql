-- uses: ingest/decoded_payments
SELECT received_at, msg_partition, msg_offset, transaction_id, amount, currency, method, phone,
    country, txn_ts, status, client_id, product_id
FROM decoded_payments WHERE reason IS NULL
