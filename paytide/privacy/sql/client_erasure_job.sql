SELECT client_id, count(*) AS n_requests, min(requested_at) AS first_requested_at,
    (SELECT count(*) FROM payments p WHERE p.client_id = r.client_id) AS n_payments,
    (
        SELECT count(*) FROM anomalies JOIN payments p USING (transaction_id)
        WHERE p.client_id = r.client_id
    ) AS n_anomalies,
    (
        SELECT count(*) FROM payment_reviews JOIN payments p USING (transaction_id)
        WHERE p.client_id = r.client_id
    ) AS n_reviews,
    (SELECT count(*) FROM payment_messages WHERE msg_key = r.client_id) AS n_messages
FROM erasure_requests r WHERE client_id IS NOT NULL GROUP BY client_id
