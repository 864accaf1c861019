WITH centred AS (
    SELECT transaction_id, client_id, amount,
        median(amount::DECIMAL(18, 4)) OVER (PARTITION BY client_id) AS median_amount
    FROM payments WHERE client_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY client_id) >= 10
), spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY client_id) AS median_deviation
    FROM centred
)
SELECT *, (amount - median_amount) / median_deviation AS score
FROM spread WHERE median_deviation > 0 AND amount - median_amount > 5 * median_deviation
