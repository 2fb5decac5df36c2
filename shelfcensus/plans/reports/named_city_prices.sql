SELECT city_name, city_id, product_id, price
FROM cities
JOIN prices USING (city_id)
WHERE city_name <> '' AND product_id IS NOT NULL AND isfinite(price)
