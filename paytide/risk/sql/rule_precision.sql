WITH verdicts AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud
    FROM payment_reviews WHERE is_fraud IS NOT NULL
    ORDER BY transaction_id, reviewed_at DESC, is_fraud DESC
), judged AS (
    SELECT * FROM payments LEFT JOIN verdicts USING (transaction_id)
), counts (anomaly_type, n_flagged, n_caught, n_false_alarms) AS (
    SELECT 'MONTANT_SUSPECT', count(*), count(*) FILTER (is_fraud), count(*) FILTER (NOT is_fraud)
    FROM judged WHERE amount > 500000
    UNION ALL
    SELECT 'PAYS_BLOQUE', count(*), count(*) FILTER (is_fraud), count(*) FILTER (NOT is_fraud)
    FROM judged WHERE country IS NULL OR country NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
    UNION ALL
    SELECT 'ECHEC_MONTANT_ELEVE', count(*), count(*) FILTER (is_fraud),
        count(*) FILTER (NOT is_fraud)
    FROM judged WHERE status = 'FAILED' AND amount > 100000
), completed AS (
    SELECT *, (SELECT count(*) FROM judged WHERE is_fraud) - n_caught AS n_missed FROM counts
)
SELECT *, n_caught / nullif(n_caught + n_false_alarms, 0) AS "precision",
    n_caught / nullif(n_caught + n_missed, 0) AS recall
FROM completed
