WITH alerts AS (
    SELECT client_id, resolved FROM anomalies JOIN payments USING (transaction_id)
)
SELECT client_id, count(*) AS n_payments, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts,
    count(DISTINCT phone) AS n_phones, count(DISTINCT country) AS n_countries,
    (
        SELECT method FROM payments own WHERE own.client_id = p.client_id
        GROUP BY method ORDER BY count(*) DESC, method LIMIT 1
    ) AS main_method,
    sum(if(status = 'SUCCESS', amount, 0))::DECIMAL(25, 2) AS spent,
    count(*) FILTER (status = 'FAILED') AS n_failed,
    (SELECT count(*) FROM alerts a WHERE a.client_id = p.client_id) AS n_anomalies,
    (SELECT count(*) FROM alerts a WHERE a.client_id = p.client_id AND NOT resolved) AS n_open
FROM payments p WHERE client_id IS NOT NULL GROUP BY client_id
