WITH sales AS (
    SELECT client_id, amount, date_trunc('week', txn_ts)::DATE AS week,
        date_trunc('week', min(txn_ts) OVER (PARTITION BY client_id))::DATE AS cohort
    FROM payments WHERE status = 'SUCCESS' AND client_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT client_id) AS size FROM sales GROUP BY cohort
)
SELECT cohort, week, count(DISTINCT client_id) AS n_clients, sum(amount)::DECIMAL(25, 2) AS spent,
    count(DISTINCT client_id) / size AS retention
FROM sales JOIN sizes USING (cohort)
GROUP BY cohort, week, size
