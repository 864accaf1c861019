-- uses: risk/double_charges
SELECT date_trunc('week', txn_ts)::DATE AS week, supplier, count(*) AS n_payments,
    sum(if(is_repeat, amount, 0))::DECIMAL(25, 2) AS to_refund,
    sum(if(is_flagged AND NOT is_repeat, amount, 0))::DECIMAL(25, 2) AS on_hold,
    sum(if(is_flagged OR is_repeat, 0, amount))::DECIMAL(25, 2) AS payable
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM double_charges) AS is_repeat,
        transaction_id IN (SELECT transaction_id FROM anomalies WHERE NOT resolved) AS is_flagged
    FROM payments WHERE status = 'SUCCESS' AND currency = 'XOF'
) LEFT JOIN products USING (product_id)
GROUP BY ALL
