SELECT txn_ts::DATE AS day, method, count(*) AS n_payments,
    sum(amount)::DECIMAL(25, 2) AS total_amount, avg(amount) AS mean_amount
FROM payments WHERE status = 'SUCCESS'
GROUP BY day, method ORDER BY day DESC, method
