SELECT ['country_method', 'country', 'method', 'all'][grouping(country, method) + 1] AS grain,
    country, method, count(*) AS n_payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (status = 'FAILED') AS n_failed, count(*) FILTER (flagged) AS n_flagged
FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM anomalies) AS flagged FROM payments)
GROUP BY CUBE (country, method) HAVING count(*) > 0
