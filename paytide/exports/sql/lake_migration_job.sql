-- uses: exports/snapshot_records
SELECT * EXCLUDE (export_date, line_id, is_valid), txn_ts::DATE AS day, export_date
FROM snapshot_records WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_date, line_id) = 1
