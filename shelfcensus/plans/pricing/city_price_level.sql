SELECT city_id, count(*) AS product_cnt, exp(avg(ln(mean / national))) AS price_level
FROM (SELECT *, avg(mean) OVER (PARTITION BY product_id) AS national FROM ({{watched_city_prices}}))
GROUP BY city_id
