-- uses: ingest/decoded_payments
WITH checked AS (
    SELECT received_at::DATE AS day,
        coalesce(NOT regexp_full_match(phone, '\+221[0-9]{9}'), false) AS phone_format,
        sent_amount <= 0 AS amount_positive,
        currency IS DISTINCT FROM 'XOF' AS currency_known,
        coalesce(method NOT IN ('WAVE', 'ORANGE_MONEY'), true) AS method_known,
        coalesce(status NOT IN ('SUCCESS', 'FAILED', 'PENDING'), true) AS status_known,
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY received_at, msg_partition, msg_offset
        ) > 1 AS id_unique
    FROM decoded_payments WHERE readable
)
SELECT day, check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
FROM checked UNPIVOT (failed FOR check_name IN (
    phone_format, amount_positive, currency_known, method_known, status_known, id_unique
))
GROUP BY day, check_name
