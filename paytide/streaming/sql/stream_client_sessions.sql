-- uses: ingest/first_payments
WITH marked AS (
    SELECT *,
        txn_ts - INTERVAL 30 MINUTE > lag(txn_ts) OVER (PARTITION BY client_id ORDER BY txn_ts)
            AS opens
    FROM first_payments WHERE client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY txn_ts) AS session_no
    FROM marked
)
SELECT client_id, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts, count(*) AS n_payments,
    count(*) FILTER (status = 'FAILED') AS n_failed,
    sum(if(status = 'SUCCESS', amount, 0))::DECIMAL(25, 2) AS spent
FROM numbered GROUP BY client_id, session_no
