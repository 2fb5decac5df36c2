SELECT city_id, product_id, price, price_avg, round(price_avg::DECIMAL(20, 2) - amount, 2)::DOUBLE AS saving
FROM ({{finite_prices}})
JOIN ({{watched_price_stats}}) USING (product_id)
WHERE price < price_avg
