SELECT p.product_id, supplier, stock,
    count(*) FILTER (txn_ts::DATE BETWEEN DATE '2023-12-17' AND DATE '2024-01-15') AS n_sold,
    max(txn_ts) AS last_sold_at,
    30::DOUBLE * if(stock < 0, 0, stock) / nullif(n_sold, 0) AS days_of_cover
FROM products p LEFT JOIN payments s ON s.product_id = p.product_id AND status = 'SUCCESS'
GROUP BY p.product_id, supplier, stock
