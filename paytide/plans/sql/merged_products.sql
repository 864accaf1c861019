-- Applies a table of priced records named applied to the products.
SELECT a.product_id, a.name, a.category, a.price_xof, a.price_usd, a.stock, a.supplier,
    if(p.product_id IS NULL, first_value(a.added_on) OVER in_order, p.added_on) AS added_on,
    a.feed_date + INTERVAL 26 HOUR AS updated_at
FROM applied a LEFT JOIN products p ON p.product_id = a.product_id
WINDOW in_order AS (PARTITION BY a.product_id ORDER BY feed_date, line_id)
QUALIFY lead(line_id) OVER in_order IS NULL
UNION ALL
SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM applied)
