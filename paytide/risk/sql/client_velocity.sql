SELECT transaction_id, client_id, txn_ts,
    count(*) OVER (client RANGE 3599999999 PRECEDING) AS n_1h,
    count(*) OVER (client RANGE 86399999999 PRECEDING) AS n_24h,
    (sum(amount) OVER (client RANGE 86399999999 PRECEDING))::DECIMAL(25, 2) AS amount_24h,
    micros - max(micros) OVER (client RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS micros_since_previous
FROM (SELECT *, epoch_us(txn_ts) AS micros FROM payments WHERE client_id IS NOT NULL)
WINDOW client AS (PARTITION BY client_id ORDER BY micros)
