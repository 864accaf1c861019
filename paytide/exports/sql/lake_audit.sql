-- uses: exports/snapshot_records
WITH stored AS (
    SELECT txn_ts::DATE AS day, count(*) AS n, sum(amount) AS total, count(*) FILTER (EXISTS (
        SELECT 1 FROM snapshot_records r
        WHERE is_valid AND export_date = p.txn_ts::DATE AND r.transaction_id = p.transaction_id
            AND r.amount = p.amount AND r.txn_ts = p.txn_ts AND r.method = p.method
            AND concat(r.currency) = concat(p.currency) AND concat(r.country) = concat(p.country)
            AND concat(r.status) = concat(p.status) AND concat(r.client_id) = concat(p.client_id)
            AND concat(r.product_id) = concat(p.product_id))) AS n_matched
    FROM payments p GROUP BY day
), exported AS (
    SELECT export_date AS day, count(is_valid) AS n, count(*) FILTER (NOT is_valid) AS n_bad,
        sum(amount) FILTER (is_valid) AS total
    FROM payment_export_lines LEFT JOIN snapshot_records USING (export_date, line_id) GROUP BY day
)
SELECT day, coalesce(s.n, 0) AS n_stored, coalesce(s.total, 0)::DECIMAL(25, 2) AS stored_amount,
    coalesce(e.n, 0) AS n_exported, coalesce(n_bad, 0) AS n_invalid,
    coalesce(e.total, 0)::DECIMAL(25, 2) AS exported_amount,
    n_stored - coalesce(n_matched, 0) AS n_missing, n_exported - coalesce(n_matched, 0) AS n_extra,
    CASE WHEN e.n IS NULL THEN 'missing' WHEN n_missing + n_extra = 0 THEN 'current'
        ELSE 'stale' END AS verdict
FROM stored s FULL JOIN exported e USING (day)
