SELECT txn_ts::DATE AS day, count(*) AS n_payments,
    count(*) - count(delay) AS n_unknown, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (is_late) AS n_next_day,
    coalesce(sum(amount) FILTER (is_late), 0)::DECIMAL(25, 2) AS next_day_amount,
    list_sort(list(delay))[(count(delay) + 1) // 2] AS p50_micros,
    list_sort(list(delay))[(99 * count(delay) + 99) // 100] AS p99_micros,
    max(delay) AS max_micros
FROM (
    SELECT *, epoch_us(created_at) - epoch_us(txn_ts) AS delay,
        created_at::DATE > txn_ts::DATE AS is_late
    FROM payments
)
GROUP BY day
