WITH sold AS ({{watched_city_prices}}),
wanted AS (
    SELECT product_id, count(city_id) AS city_cnt, list(city_id) AS sellers
    FROM ({{watched_products}})
    LEFT JOIN sold USING (product_id)
    GROUP BY product_id
)
SELECT
    city_id,
    (row_number() OVER (PARTITION BY city_id ORDER BY city_cnt DESC, product_id))::INT AS gap_no,
    product_id,
    city_cnt
FROM cities
JOIN wanted ON NOT list_contains(sellers, city_id)
QUALIFY gap_no <= 10
