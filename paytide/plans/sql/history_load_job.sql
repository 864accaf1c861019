WITH checked AS (
    SELECT 'payments' AS target, load_id,
        TRY_CAST(round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2))
            AS number,
        number IS NULL OR transaction_id IS NULL OR method IS NULL OR txn_ts IS NULL
            OR length(transaction_id) > 100 OR length(currency) > 3 OR length(method) > 50
            OR length(phone) > 20 OR length(country) > 3 OR length(status) > 20
            OR length(client_id) > 100 OR length(product_id) > 100 AS is_bad,
        transaction_id IS NOT NULL AND (
            transaction_id IN (SELECT transaction_id FROM payments)
            OR count(*) OVER (PARTITION BY transaction_id ORDER BY load_id) > 1
        ) AS conflicts
    FROM payment_imports
    UNION ALL
    SELECT 'fx_rates', load_id,
        TRY_CAST(round(TRY_CAST(rate::VARCHAR AS DECIMAL(38, 30)), 6) AS DECIMAL(10, 6)) AS number,
        number IS NULL OR collected_at IS NULL
            OR length(base) > 3 OR length(quote) > 3 OR length(source) > 50,
        false
    FROM rate_imports
)
SELECT target, load_id, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad,
    count(*) FILTER (conflicts) AS n_conflicts, n_bad + n_conflicts = 0 AS loaded,
    if(loaded, sum(number), 0)::DECIMAL(30, 6) AS loaded_total
FROM checked GROUP BY target, load_id
