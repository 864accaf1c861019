-- The mean is rounded half away from zero in whole cents, as avg would give a double.
SELECT count(*) AS n_payments, sum(amount)::DECIMAL(25, 2) AS total_amount,
    (sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(*)) // (2 * count(*))) * 0.01)
        ::DECIMAL(15, 2) AS mean_amount,
    sum(if(status = 'SUCCESS', 1, 0))::BIGINT AS n_success,
    sum(if(status = 'FAILED', 1, 0))::BIGINT AS n_failed,
    sum(if(method = 'WAVE', 1, 0))::BIGINT AS n_wave,
    sum(if(method = 'ORANGE_MONEY', 1, 0))::BIGINT AS n_orange
FROM payments
