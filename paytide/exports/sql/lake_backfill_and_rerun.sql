SELECT txn_ts::DATE AS day, strftime(day, 'paiements/year=%Y/month=%m/day=%d') AS folder,
    count(*) FILTER (created_at IS NULL OR created_at::DATE <= txn_ts::DATE) AS n_first,
    count(*) AS n_final, sum(amount)::DECIMAL(25, 2) AS total_amount, n_first < n_final AS rewritten
FROM payments GROUP BY day
