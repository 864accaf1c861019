-- uses: ingest/decoded_payments
SELECT *, 'MONTANT_SUSPECT' AS anomaly_type,
    if(sent_amount > 1000000, 'HIGH', 'MEDIUM') AS severity,
    format('Montant {:,.0f} XOF dépasse le seuil de 500,000 XOF', sent_amount) AS description
FROM decoded_payments WHERE readable AND sent_amount > 500000
UNION ALL
SELECT *, 'PAYS_BLOQUE', 'CRITICAL',
    'Transaction depuis pays non autorisé : ' || coalesce(country, 'None')
FROM decoded_payments
WHERE readable AND coalesce(country, '') NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
UNION ALL
SELECT *, 'ECHEC_MONTANT_ELEVE', 'MEDIUM',
    format('Échec d''une transaction de {:,.0f} XOF', sent_amount)
FROM decoded_payments WHERE readable AND status = 'FAILED' AND sent_amount > 100000
