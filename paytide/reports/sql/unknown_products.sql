-- uses: catalog/catalog_records
SELECT product_id, count(*) AS n_payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts,
    (
        SELECT min(feed_date) FROM catalog_records r
        WHERE r.reason IS NULL AND r.product_id = p.product_id
    ) AS first_feed_date
FROM payments p
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
