-- uses: ingest/decoded_payments
SELECT transaction_id, count(*) AS n_messages,
    count(*) FILTER (received_at >= first_at + INTERVAL 1 HOUR) AS n_beyond,
    count(*) FILTER (previous_at IS NULL OR date_diff('hour', previous_at, received_at) > 1)
        AS n_passed
FROM (
    SELECT *, first_value(received_at) OVER copies AS first_at,
        lag(received_at) OVER copies AS previous_at
    FROM decoded_payments WHERE reason IS NULL
    WINDOW copies AS (PARTITION BY transaction_id ORDER BY received_at)
)
GROUP BY transaction_id
