SELECT city_id, min(price) AS min_price, max(price) AS max_price
FROM prices
WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(price)
GROUP BY city_id
