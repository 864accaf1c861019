SELECT (row_number() OVER (ORDER BY txn_ts DESC, transaction_id))::INT AS row_no, *
FROM payments ORDER BY row_no LIMIT 20
