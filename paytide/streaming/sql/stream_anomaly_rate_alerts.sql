-- uses: ingest/decoded_payments, ingest/rule_hits
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
    count(flagged) AS n_flagged, n_flagged / n_messages AS anomaly_rate,
    n_flagged * 10 > n_messages AS alert
FROM decoded_payments
LEFT JOIN (SELECT DISTINCT msg_partition, msg_offset, true AS flagged FROM rule_hits)
    USING (msg_partition, msg_offset)
WHERE readable GROUP BY hour_start
