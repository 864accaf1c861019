SELECT transaction_id, lag(transaction_id) OVER purchase AS previous_id,
    client_id, product_id, amount, txn_ts,
    epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER purchase) AS gap_micros
FROM payments WHERE status = 'SUCCESS' AND client_id IS NOT NULL AND product_id IS NOT NULL
WINDOW purchase AS (PARTITION BY client_id, product_id, amount ORDER BY txn_ts, transaction_id)
QUALIFY gap_micros <= 120000000
