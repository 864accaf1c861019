-- uses: catalog/catalog_records, reports/latest_rate
SELECT *,
    TRY_CAST(
        round_even(price_xof::DOUBLE * (SELECT rate::DOUBLE FROM latest_rate) * 100, 0) / 100
        AS DECIMAL(15, 2)
    ) AS price_usd
FROM catalog_records WHERE reason IS NULL
