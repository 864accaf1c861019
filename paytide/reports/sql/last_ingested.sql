SELECT (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, transaction_id))::INT AS row_no,
    transaction_id, amount, method, status, country
FROM payments ORDER BY row_no LIMIT 5
