SELECT city_id, product_id, observed_week AS week_start, price
FROM ({{dated_price_updates}})
WHERE city_id IS NOT NULL AND product_id IN (SELECT product_id FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY city_id, product_id, observed_week ORDER BY observed_at DESC, update_id DESC) = 1
    AND NOT is_deleted AND isfinite(price) AND price > 0
