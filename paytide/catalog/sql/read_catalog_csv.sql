-- uses: catalog/catalog_records
SELECT feed_date, product_id, name, category, price_xof, stock, supplier, added_on
FROM catalog_records WHERE reason IS NULL
