WITH RECURSIVE seeds AS (
    SELECT client_id, bool_or(transaction_id IN (
        SELECT transaction_id FROM anomalies WHERE severity = 'CRITICAL' AND NOT resolved
    )) AS is_seed
    FROM payments WHERE client_id IS NOT NULL GROUP BY client_id
), links AS (
    SELECT DISTINCT client_id, phone, is_seed::DOUBLE AS seed
    FROM payments JOIN seeds USING (client_id) WHERE regexp_full_match(phone, '\+221[0-9]{9}')
), scores (step, client_id, score) AS (
    SELECT 0, client_id, is_seed::DOUBLE FROM seeds
    UNION ALL
    SELECT step + 1, client_id, (seed + avg(phone_score)) / 2
    FROM links JOIN (
        SELECT step, phone, avg(score) AS phone_score
        FROM scores JOIN links USING (client_id) WHERE step < 10 GROUP BY step, phone
    ) USING (phone)
    GROUP BY step, client_id, seed
)
SELECT client_id, is_seed, coalesce(score, is_seed::DOUBLE) AS score
FROM seeds LEFT JOIN (SELECT * FROM scores WHERE step = 10) USING (client_id)
