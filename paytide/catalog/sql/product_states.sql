-- uses: catalog/catalog_records
WITH states AS (
    SELECT product_id, NULL::DATE AS feed_date,
        struct_pack(name, category, price_xof, stock, supplier) AS state
    FROM products
    UNION ALL
    SELECT product_id, feed_date, struct_pack(name, category, price_xof, stock, supplier)
    FROM catalog_records WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, feed_date ORDER BY line_id DESC) = 1
)
SELECT *, lag(state) OVER (PARTITION BY product_id ORDER BY feed_date NULLS FIRST) AS earlier
FROM states
