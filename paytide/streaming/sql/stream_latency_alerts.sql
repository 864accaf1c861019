-- uses: ingest/decoded_payments
SELECT msg_partition, date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
    count(*) FILTER (latency > 1000000) AS n_slow, min(latency) AS min_micros,
    max(latency) AS max_micros, n_slow * 2 > n_messages AS alert
FROM (SELECT *, epoch_us(received_at) - epoch_us(txn_ts) AS latency FROM decoded_payments)
WHERE reason IS NULL GROUP BY msg_partition, hour_start
