-- uses: catalog/catalog_records
SELECT line_id, feed_date, reason, line_text FROM catalog_records WHERE reason IS NOT NULL
