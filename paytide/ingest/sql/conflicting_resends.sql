-- uses: ingest/decoded_payments
SELECT transaction_id, count(*) AS n_messages,
    count(DISTINCT (
        amount, currency, method, phone, country, txn_ts, status, client_id, product_id
    ))
        AS n_versions,
    first(amount ORDER BY received_at, msg_partition, msg_offset) AS first_amount,
    last(amount ORDER BY received_at, msg_partition, msg_offset) AS last_amount,
    first(status ORDER BY received_at, msg_partition, msg_offset) AS first_status,
    last(status ORDER BY received_at, msg_partition, msg_offset) AS last_status,
    max(received_at) AS last_received_at
FROM decoded_payments WHERE reason IS NULL
GROUP BY transaction_id HAVING n_versions > 1
