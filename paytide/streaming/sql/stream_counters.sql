-- uses: ingest/decoded_payments, ingest/decoded_rates, ingest/rule_hits
SELECT 'payments' AS stream_name, count(*) AS n_read, count(reason) AS n_rejected,
    (SELECT count(*) FROM rule_hits) AS n_anomalies
FROM decoded_payments
UNION ALL
SELECT 'rates', count(*), count(reason), 0 FROM decoded_rates
