SELECT *
FROM ({{finite_prices}})
WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price > 0
