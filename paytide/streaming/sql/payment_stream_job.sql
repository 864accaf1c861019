-- uses: ingest/first_payments, ingest/rule_hits
WITH paid AS (
    SELECT * FROM payments
    UNION ALL
    SELECT transaction_id, amount, currency, method, phone, country, txn_ts, status, client_id,
        product_id, received_at
    FROM first_payments WHERE transaction_id NOT IN (SELECT transaction_id FROM payments)
), flagged AS (
    SELECT transaction_id, count(*) AS n
    FROM (SELECT transaction_id FROM anomalies UNION ALL SELECT transaction_id FROM rule_hits)
    GROUP BY transaction_id
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS n_anomalies
FROM paid FULL JOIN flagged USING (transaction_id)
