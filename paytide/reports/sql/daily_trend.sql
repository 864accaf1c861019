SELECT txn_ts::DATE AS day, count(*) AS n_payments,
    round(sum(amount))::DECIMAL(25, 0) AS total_amount
FROM payments WHERE status = 'SUCCESS'
GROUP BY day ORDER BY day
