SELECT count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
    coalesce(avg(amount), 0) AS mean_amount,
    sum(if(status = 'SUCCESS', 1, 0))::BIGINT AS n_success,
    sum(if(status = 'FAILED', 1, 0))::BIGINT AS n_failed,
    (SELECT count(*) FROM anomalies WHERE detected_at::DATE = DATE '2024-01-15') AS n_anomalies
FROM payments WHERE txn_ts::DATE = DATE '2024-01-15'
