SELECT method, count(*) AS n_payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    (round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10)::DECIMAL(4, 1) AS share_pct
FROM payments WHERE status = 'SUCCESS'
GROUP BY method ORDER BY n_payments DESC, method
