-- uses: ingest/rule_hits
SELECT msg_partition, msg_offset, anomaly_type, transaction_id, severity, description, amount,
    method, country, received_at AS detected_at
FROM rule_hits
