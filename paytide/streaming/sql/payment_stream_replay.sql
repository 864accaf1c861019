-- uses: ingest/decoded_payments
SELECT m.transaction_id, msg_partition, msg_offset, m.amount, m.txn_ts,
    CASE
        WHEN p.transaction_id IS NULL THEN 'missing'
        WHEN (m.amount, m.currency, m.method, m.phone, m.country, m.txn_ts, m.status, m.client_id,
            m.product_id) IS NOT DISTINCT FROM (p.amount, p.currency, p.method, p.phone, p.country,
            p.txn_ts, p.status, p.client_id, p.product_id) THEN 'same'
        ELSE 'different'
    END AS outcome
FROM decoded_payments m LEFT JOIN payments p ON p.transaction_id = m.transaction_id
WHERE reason IS NULL AND received_at >= TIMESTAMP '2024-01-17 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY m.transaction_id ORDER BY received_at, msg_partition, msg_offset
) = 1
