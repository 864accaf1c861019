SELECT row_number() OVER (ORDER BY category NULLS LAST, price_xof DESC, product_id) AS row_no,
    product_id, name, category, price_xof, price_usd, stock, supplier
FROM products ORDER BY row_no
