WITH pauses AS (
    SELECT lag(collected_at) OVER (ORDER BY collected_at) AS gap_start, collected_at AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
    FROM fx_rates WHERE base = 'XOF' AND quote = 'USD'
)
SELECT gap_start, gap_end, gap_micros, count(txn_ts) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
FROM pauses LEFT JOIN payments ON txn_ts > gap_start AND txn_ts < gap_end
WHERE gap_micros > 3600000000
GROUP BY gap_start, gap_end, gap_micros
