SELECT nullif(transaction_id, '') AS transaction_id, amount, nullif(currency, '') AS currency,
    nullif(method, '') AS method, nullif(country, '') AS country, txn_ts,
    nullif(status, '') AS status, nullif(client_id, '') AS client_id,
    nullif(product_id, '') AS product_id
FROM payments WHERE txn_ts::DATE = DATE '2024-01-15'
