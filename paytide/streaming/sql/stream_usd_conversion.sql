-- uses: ingest/first_payments, ingest/decoded_rates
WITH quotes AS (
    SELECT collected_at, max(rate) AS quoted
    FROM decoded_rates WHERE reason IS NULL AND base = 'XOF' AND quote = 'USD' GROUP BY collected_at
)
SELECT transaction_id, txn_ts, amount,
    CASE WHEN collected_at >= txn_ts - INTERVAL 24 HOUR THEN quoted END AS rate,
    CASE WHEN rate IS NOT NULL THEN collected_at END AS rate_at,
    round(amount::DECIMAL(25, 2) * rate, 2)::DECIMAL(20, 2) AS amount_usd
FROM first_payments ASOF LEFT JOIN quotes ON txn_ts >= collected_at
WHERE currency = 'XOF'
