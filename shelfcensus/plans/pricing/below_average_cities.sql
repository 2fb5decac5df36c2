SELECT city_id, count(*) AS cheap_cnt, count(DISTINCT product_id) AS product_cnt
FROM ({{below_average_offers}})
GROUP BY city_id
