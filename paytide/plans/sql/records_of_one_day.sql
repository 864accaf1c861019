-- uses: catalog/priced_records
SELECT * FROM priced_records WHERE feed_date = DATE '2024-01-15'
