WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') THEN [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM catalog_lines
    WHERE line_text NOT IN ('', 'produit_id,nom,categorie,prix_xof,stock,fournisseur,date_ajout')
), typed AS (
    SELECT *, fields[1] AS product_id, fields[2] AS name, fields[3] AS category,
        CASE WHEN regexp_full_match(fields[4], '-?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(round(TRY_CAST(fields[4] AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2))
        END AS price_xof,
        CASE WHEN regexp_full_match(fields[5], '-?\d+')
            THEN TRY_CAST(fields[5] AS INT) END AS stock,
        fields[6] AS supplier,
        CASE WHEN regexp_full_match(fields[7], '\d{4}-\d\d-\d\d') AND fields[7] NOT LIKE '0000%'
            THEN TRY_CAST(fields[7] AS DATE) END AS added_on
    FROM split
)
SELECT * EXCLUDE (fields),
    CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN product_id IS NULL OR name IS NULL OR fields[4] IS NULL THEN 'missing_field'
        WHEN price_xof IS NULL THEN 'bad_price'
        WHEN fields[5] IS NOT NULL AND stock IS NULL THEN 'bad_stock'
        WHEN fields[7] IS NOT NULL AND added_on IS NULL THEN 'bad_date'
        WHEN length(product_id) > 100 OR length(name) > 255 OR length(category) > 100
            OR length(supplier) > 255 THEN 'too_long'
    END AS reason
FROM typed
