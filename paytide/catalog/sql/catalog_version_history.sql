-- uses: catalog/product_states
SELECT product_id, (row_number() OVER versions)::INT AS version_no, state.*,
    feed_date AS valid_from, lead(feed_date) OVER versions AS valid_to
FROM product_states WHERE state IS DISTINCT FROM earlier
WINDOW versions AS (PARTITION BY product_id ORDER BY feed_date NULLS FIRST)
