WITH split AS (
    SELECT export_date, line_id, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), ''))
    END AS f
    FROM payment_export_lines
    WHERE line_text NOT IN ('', 'transaction_id,montant,devise,methode_paiement,pays,'
        || 'timestamp_transaction,statut,client_id,produit_id')
)
SELECT f[1] AS transaction_id,
    if(regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?'),
        TRY_CAST(round(TRY_CAST(f[2] AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)), NULL) AS amount,
    f[3] AS currency, f[4] AS method, f[5] AS country,
    if(regexp_full_match(f[6], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
        AND NOT starts_with(f[6], '0000'), TRY_CAST(f[6] AS TIMESTAMP), NULL) AS txn_ts,
    f[7] AS status, f[8] AS client_id, f[9] AS product_id, export_date, line_id,
    NOT coalesce(transaction_id IS NULL OR amount IS NULL OR method IS NULL OR txn_ts IS NULL
        OR length(transaction_id) > 100 OR length(currency) > 3 OR length(method) > 50
        OR length(country) > 3 OR length(status) > 20 OR length(client_id) > 100
        OR length(product_id) > 100, false) AS is_valid
FROM split
