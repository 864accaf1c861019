-- uses: catalog/priced_records
SELECT feed_date, product_id, name, category, price_xof, stock, supplier, added_on, price_usd
FROM priced_records
