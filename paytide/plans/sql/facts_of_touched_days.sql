-- uses: reports/stored_facts, ingest/first_payments, ingest/rule_hits, ingest/decoded_rates
WITH added (day, amount, method, anomaly, rate) AS (
    SELECT txn_ts::DATE, amount, method, NULL::INT, NULL::DECIMAL(10, 6)
    FROM first_payments WHERE transaction_id NOT IN (SELECT transaction_id FROM payments)
    UNION ALL SELECT received_at::DATE, NULL, NULL, 1, NULL FROM rule_hits
    UNION ALL SELECT collected_at::DATE, NULL, NULL, NULL, rate
    FROM decoded_rates WHERE reason IS NULL
)
SELECT * FROM added
UNION ALL
SELECT * FROM stored_facts WHERE day IN (SELECT day FROM added)
