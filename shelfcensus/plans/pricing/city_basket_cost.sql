WITH sold AS ({{watched_city_prices}}),
basket AS (SELECT product_id, avg(mean) AS national FROM sold GROUP BY product_id)
SELECT
    cities.city_id,
    count(mean) AS priced_cnt,
    count(national) - count(mean) AS filled_cnt,
    coalesce(sum(coalesce(mean, national)), 0) AS basket_cost
FROM cities
LEFT JOIN basket ON true
LEFT JOIN sold ON sold.city_id = cities.city_id AND sold.product_id = basket.product_id
GROUP BY cities.city_id
