SELECT city_id, city_name, product_id, product_name, price
FROM prices
LEFT JOIN cities USING (city_id)
LEFT JOIN products USING (product_id)
WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(price)
