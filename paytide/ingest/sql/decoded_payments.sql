WITH objects AS (
    -- DuckDB's parser forgives NaN, Infinity and trailing commas; strict JSON does not.
    SELECT *,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            )
        THEN msg_value END AS body
    FROM payment_messages
), sent AS (
    SELECT *,
        body ->> 'transaction_id' AS transaction_id,
        CASE WHEN json_type(body, '$.montant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN body ->> 'montant' END AS number,
        body ->> 'devise' AS currency,
        body ->> 'methode_paiement' AS method,
        body ->> 'numero_telephone' AS phone,
        body ->> 'pays' AS country,
        body ->> 'timestamp_transaction' AS time_text,
        body ->> 'statut' AS status,
        body ->> 'client_id' AS client_id,
        body ->> 'produit_id' AS product_id
    FROM objects
), typed AS (
    SELECT *,
        TRY_CAST(number AS DOUBLE) AS sent_amount,
        TRY_CAST(round(TRY_CAST(number AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS amount,
        CASE WHEN regexp_full_match(
            time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) AND time_text NOT LIKE '0000%' THEN TRY_CAST(time_text AS TIMESTAMP) END AS txn_ts
    FROM sent
)
SELECT * EXCLUDE (body, number, time_text),
    transaction_id IS NOT NULL AND number IS NOT NULL AS readable,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN transaction_id IS NULL OR (body ->> 'montant') IS NULL OR method IS NULL
            OR time_text IS NULL OR NOT list_has_all(json_keys(body), ['devise', 'statut'])
            THEN 'missing_field'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN txn_ts IS NULL THEN 'bad_time'
        WHEN length(transaction_id) > 100 OR length(currency) > 3 OR length(method) > 50
            OR length(phone) > 20 OR length(country) > 3 OR length(status) > 20
            OR length(client_id) > 100 OR length(product_id) > 100
            THEN 'too_long'
    END AS reason
FROM typed
