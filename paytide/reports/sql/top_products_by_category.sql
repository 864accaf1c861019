SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, product_id))::INT
        AS row_no,
    product_id, name, supplier, count(*) AS n_payments, sum(amount)::DECIMAL(25, 2) AS revenue
FROM payments JOIN products USING (product_id)
WHERE status = 'SUCCESS' AND category IS NOT NULL
GROUP BY category, product_id, name, supplier QUALIFY row_no <= 10
