WITH judged AS (
    SELECT amount, verdict
    FROM payments LEFT JOIN (
        SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, is_fraud) AS verdict
        FROM payment_reviews WHERE is_fraud IS NOT NULL GROUP BY transaction_id
    ) USING (transaction_id)
)
SELECT threshold,
    (SELECT count(*) FROM judged WHERE amount > threshold) AS n_flagged,
    (SELECT count(*) FROM judged WHERE amount > threshold AND verdict) AS n_caught,
    (SELECT count(*) FROM judged WHERE amount > threshold AND NOT verdict) AS n_false_alarms,
    (SELECT count(*) FROM judged WHERE amount <= threshold AND verdict) AS n_missed
FROM generate_series(100000, 2000000, 100000) AS candidates (threshold)
