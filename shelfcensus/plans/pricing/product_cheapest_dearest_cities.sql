WITH complete AS (
    SELECT DISTINCT * FROM prices WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(price)
), sides AS (
    SELECT *, 'cheapest' AS side FROM complete QUALIFY price = min(price) OVER (PARTITION BY product_id)
    UNION ALL
    SELECT *, 'dearest' FROM complete QUALIFY price = max(price) OVER (PARTITION BY product_id)
)
SELECT product_id, side, city_id, city_name, price
FROM sides
LEFT JOIN cities USING (city_id)
