SELECT *,
    (sum(revenue) OVER (
        PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    ))::DECIMAL(25, 2) AS revenue_7d
FROM (
    SELECT txn_ts::DATE AS day, category, count(*) AS n_payments,
        count(DISTINCT client_id) AS n_clients, sum(amount)::DECIMAL(25, 2) AS revenue
    FROM payments LEFT JOIN products USING (product_id)
    WHERE status = 'SUCCESS' GROUP BY day, category
)
