-- uses: plans/records_of_one_day as applied, plans/merged_products
SELECT * FROM merged_products
