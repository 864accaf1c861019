-- uses: plans/history_load_job as loads, ingest/first_payments, ingest/rule_hits
-- uses: streaming/rate_stream_job as quotes
WITH loaded_payments AS (
    SELECT * FROM payment_imports
    WHERE load_id IN (SELECT load_id FROM loads WHERE loaded AND target = 'payments')
), facts(table_name, moment, number) AS (
    SELECT 'payments', txn_ts, amount::DECIMAL(30, 6) FROM payments
    UNION ALL
    SELECT 'payments', txn_ts, round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2)
        ::DECIMAL(30, 6)
    FROM loaded_payments
    UNION ALL
    SELECT 'payments', txn_ts, amount FROM first_payments
    ANTI JOIN payments USING (transaction_id) ANTI JOIN loaded_payments USING (transaction_id)
    UNION ALL SELECT 'anomalies', detected_at, amount FROM anomalies
    UNION ALL SELECT 'anomalies', received_at, amount FROM rule_hits
    UNION ALL SELECT 'fx_rates', collected_at, rate FROM quotes
    UNION ALL
    SELECT 'fx_rates', collected_at, round(TRY_CAST(rate::VARCHAR AS DECIMAL(38, 30)), 6)
        ::DECIMAL(30, 6)
    FROM rate_imports
    WHERE load_id IN (SELECT load_id FROM loads WHERE loaded AND target = 'fx_rates')
), wanted AS (
    SELECT table_name, unnest(['2023-11-16', '2023-12-10', '2024-01-14', '2024-01-24'])::DATE AS day
    FROM unnest(['payments', 'anomalies', 'fx_rates']) AS names(table_name)
)
SELECT w.table_name, day, count(moment) AS n_rows, coalesce(sum(number), 0)::DECIMAL(30, 6) AS total
FROM wanted w LEFT JOIN facts f ON f.table_name = w.table_name AND moment::DATE = day
GROUP BY ALL
