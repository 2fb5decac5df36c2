SELECT city_id, product_id, min(price) AS lowest, min(amount) AS lowest_amount, avg(price) AS mean
FROM ({{offers}})
WHERE product_id IN (SELECT product_id FROM watchlist)
GROUP BY city_id, product_id
