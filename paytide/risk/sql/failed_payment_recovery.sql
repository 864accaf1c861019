SELECT f.transaction_id, f.method, f.amount, f.txn_ts,
    s.transaction_id AS recovery_id, s.method AS recovery_method,
    epoch_us(s.txn_ts) - epoch_us(f.txn_ts) AS wait_micros
FROM payments f
LEFT JOIN payments s
    ON s.status = 'SUCCESS' AND s.client_id = f.client_id AND s.product_id = f.product_id
    AND s.txn_ts > f.txn_ts AND s.txn_ts <= f.txn_ts + INTERVAL 30 MINUTE
WHERE f.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY s.txn_ts, s.transaction_id) = 1
