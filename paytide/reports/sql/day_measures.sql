-- Summarises a table named facts, laid out like stored_facts. Means are rounded half away from
-- zero in whole units of their last digit, as avg would give a double.
SELECT day AS stat_date, count(amount) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
    coalesce(
        sign(sum(amount))
        * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // (2 * count(amount))) * 0.01,
        0
    )::DECIMAL(15, 2) AS mean_amount,
    sum((method = 'WAVE')::INT)::BIGINT AS n_wave,
    sum((method = 'ORANGE_MONEY')::INT)::BIGINT AS n_orange,
    count(anomaly) AS n_anomalies,
    (
        sign(sum(rate))
        * (((abs(sum(rate)) * 2000000)::HUGEINT + count(rate)) // (2 * count(rate))) * 0.000001
    )::DECIMAL(10, 6) AS mean_rate
FROM facts GROUP BY day
