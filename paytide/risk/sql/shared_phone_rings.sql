WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, phone FROM payments
    WHERE client_id IS NOT NULL AND regexp_full_match(phone, '\+221[0-9]{9}')
), reach (client_id, other) AS (
    SELECT client_id, client_id FROM payments WHERE client_id IS NOT NULL
    UNION
    SELECT reach.client_id, theirs.client_id
    FROM reach JOIN links mine ON mine.client_id = reach.other JOIN links theirs USING (phone)
), members AS (
    SELECT client_id, min(other) AS ring_id FROM reach GROUP BY client_id
)
SELECT client_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_clients,
    (
        SELECT count(DISTINCT phone) FROM members JOIN links USING (client_id)
        WHERE ring_id = m.ring_id
    ) AS ring_phones,
    (
        SELECT count(*) FROM members JOIN payments USING (client_id)
        WHERE ring_id = m.ring_id AND transaction_id IN (SELECT transaction_id FROM anomalies)
    ) AS ring_flagged
FROM members m
