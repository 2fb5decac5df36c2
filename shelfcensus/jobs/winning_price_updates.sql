SELECT *
FROM price_updates
WHERE city_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, product_id ORDER BY observed_at DESC, update_id DESC) = 1
