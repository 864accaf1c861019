WITH down AS (
    SELECT method, date_trunc('hour', txn_ts) AS hour_start, count(*) AS n_payments,
        count(*) FILTER (status = 'FAILED') AS n_failed,
        sum(amount) FILTER (status = 'FAILED') AS failed_amount
    FROM payments GROUP BY ALL
    HAVING n_payments >= 5 AND n_failed > n_payments / 2
), marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY method ORDER BY hour_start)
        IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM down
)
SELECT method, min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
    sum(n_payments)::BIGINT AS n_payments, sum(n_failed)::BIGINT AS n_failed,
    sum(failed_amount)::DECIMAL(25, 2) AS failed_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY method ORDER BY hour_start) AS run FROM marked)
GROUP BY method, run
