-- uses: ingest/first_payments
SELECT client_id, window_start, count(*) AS n_payments,
    count(*) FILTER (status = 'FAILED') AS n_failed, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, txn_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM first_payments WHERE client_id IS NOT NULL
)
GROUP BY client_id, window_start HAVING count(*) >= 5
