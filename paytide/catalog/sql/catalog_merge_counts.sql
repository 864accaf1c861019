-- uses: catalog/catalog_records, catalog/product_states
SELECT d.feed_date,
    (SELECT count(*) FROM catalog_records r WHERE r.feed_date = d.feed_date) AS n_records,
    (SELECT count(reason) FROM catalog_records r WHERE r.feed_date = d.feed_date) AS n_rejected,
    count(state) FILTER (earlier IS NULL) AS n_inserted,
    count(earlier) FILTER (state IS DISTINCT FROM earlier) AS n_changed,
    count(earlier) FILTER (state IS NOT DISTINCT FROM earlier) AS n_unchanged,
    (
        SELECT count(DISTINCT product_id) FROM product_states known
        WHERE known.feed_date IS NULL OR known.feed_date < d.feed_date
    ) - count(earlier) AS n_absent
FROM (SELECT DISTINCT feed_date FROM catalog_lines) d
LEFT JOIN product_states s ON s.feed_date = d.feed_date
GROUP BY d.feed_date
