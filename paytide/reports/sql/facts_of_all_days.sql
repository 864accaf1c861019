-- uses: reports/stored_facts
SELECT * FROM (
    SELECT unnest(generate_series(min(txn_ts)::DATE, max(txn_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS day
    FROM payments
) LEFT JOIN stored_facts USING (day)
