WITH verdicts AS (
    SELECT * FROM payment_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, is_fraud DESC) = 1
), judged AS (
    SELECT a.*, CASE WHEN NOT resolved AND NOT is_fraud
        AND (detected_at IS NULL OR detected_at <= reviewed_at) THEN reviewed_at END AS cleared_at
    FROM anomalies a LEFT JOIN verdicts USING (transaction_id)
)
SELECT * REPLACE (if(cleared_at IS NULL, resolved, true) AS resolved) FROM judged
