SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY price DESC, product_id) AS line_no, product_id, price
FROM prices
WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(price)
