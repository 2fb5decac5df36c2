WITH RECURSIVE forms AS (
    SELECT
        product_id,
        product_name,
        nullif(
            trim(regexp_replace(replace(nfc_normalize(lower(product_name)), '"', ''), '[\t-\r\x{85}\pZ]+', ' ', 'g')), ''
        ) AS form
    FROM products
    WHERE product_id IS NOT NULL
), links AS (
    SELECT DISTINCT one.product_id AS a, other.product_id AS b FROM forms AS one JOIN forms AS other USING (form)
), reached (product_id, other_id) AS (
    SELECT product_id, product_id FROM forms
    UNION
    SELECT product_id, b FROM reached JOIN links ON a = other_id
), named AS (
    SELECT product_id, min(product_name) FILTER (form IS NOT NULL) AS product_name, count(DISTINCT form) AS name_cnt
    FROM forms
    GROUP BY product_id
)
SELECT named.*, min(other_id) AS group_id, count(*) AS group_size
FROM named
JOIN reached USING (product_id)
GROUP BY ALL
