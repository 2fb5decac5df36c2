SELECT
    city_id,
    product_id,
    count(*) AS row_cnt,
    count(DISTINCT price) FILTER (isfinite(price)) AS distinct_price_cnt,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price,
    distinct_price_cnt > 1 AS conflicting
FROM prices
WHERE city_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY city_id, product_id
HAVING count(*) > 1
