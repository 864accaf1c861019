SELECT a.*, p.phone
FROM anomalies a LEFT JOIN payments p USING (transaction_id)
WHERE NOT a.resolved
