SELECT transaction_id, anomaly_type, severity, amount, method, country, txn_ts
FROM (
    SELECT *, 'MONTANT_SUSPECT' AS anomaly_type, if(amount > 1000000, 'HIGH', 'MEDIUM') AS severity
    FROM payments WHERE amount > 500000
    UNION ALL
    SELECT *, 'PAYS_BLOQUE', 'CRITICAL'
    FROM payments WHERE coalesce(country, '') NOT IN ('SN', 'ML', 'CI', 'BF', 'GN')
    UNION ALL
    SELECT *, 'ECHEC_MONTANT_ELEVE', 'MEDIUM'
    FROM payments WHERE status = 'FAILED' AND amount > 100000
) ANTI JOIN anomalies USING (transaction_id, anomaly_type)
