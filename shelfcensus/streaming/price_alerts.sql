SELECT DISTINCT update_id, city_id, product_id, price, price_avg, observed_at
FROM price_updates
JOIN ({{watched_price_stats}}) USING (product_id)
WHERE NOT is_deleted AND isfinite(price) AND price < price_avg
