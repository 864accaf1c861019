-- uses: ingest/new_payments, ingest/rule_hits
WITH paid AS (
    SELECT *, unnest([0, 1, 2]) AS stage FROM payments
    UNION ALL
    SELECT *, unnest(if(created_at < '2024-01-28', [1, 2], [2])) FROM new_payments
), active AS (
    SELECT transaction_id, detected_at, unnest([0, 1, 2]) AS stage FROM anomalies WHERE NOT resolved
    UNION ALL
    SELECT transaction_id, received_at, unnest(if(received_at < '2024-01-28', [1, 2], [2]))
    FROM rule_hits
)
SELECT stage, 'daily_by_method' AS view_name, txn_ts::DATE AS day, method, count(*) AS n,
    sum(amount)::DECIMAL(25, 2) AS total_amount, NULL::BIGINT AS n_with_phone
FROM paid WHERE status = 'SUCCESS' GROUP BY stage, day, method
UNION ALL
SELECT stage, 'active_anomalies', detected_at::DATE AS day, NULL, count(*), NULL, count(phone)
FROM active LEFT JOIN paid USING (stage, transaction_id) GROUP BY stage, day
