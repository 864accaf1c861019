-- uses: catalog/priced_records as applied, plans/merged_products
SELECT * FROM merged_products
