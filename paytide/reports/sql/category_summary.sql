SELECT category, count(*) AS n_products,
    round_even(avg(price_xof), 0)::DECIMAL(15, 0) AS mean_price_xof,
    coalesce(sum(stock), 0)::BIGINT AS total_stock
FROM products WHERE category IS NOT NULL
GROUP BY category ORDER BY mean_price_xof DESC, category
