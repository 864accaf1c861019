SELECT product_id, name, price_xof, price_usd FROM products ORDER BY product_id LIMIT 5
