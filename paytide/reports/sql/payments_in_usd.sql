WITH quotes AS (
    SELECT collected_at, max(rate) AS quoted
    FROM fx_rates WHERE base = 'XOF' AND quote = 'USD' GROUP BY collected_at
)
SELECT transaction_id, txn_ts, currency, amount,
    CASE WHEN currency = 'XOF' THEN coalesce(quoted, 0.00167) END AS rate,
    CASE WHEN currency = 'XOF' THEN collected_at END AS rate_at,
    round(amount::DECIMAL(25, 2) * rate, 2)::DECIMAL(20, 2) AS amount_usd
FROM payments ASOF LEFT JOIN quotes ON txn_ts >= collected_at
