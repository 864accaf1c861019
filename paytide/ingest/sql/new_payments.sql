-- uses: ingest/first_payments
SELECT transaction_id, amount, currency, method, phone, country, txn_ts, status, client_id,
    product_id, received_at AS created_at
FROM first_payments ANTI JOIN payments USING (transaction_id)
