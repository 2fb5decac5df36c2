SELECT
    product_id,
    count(city_id) AS city_cnt,
    coalesce(sum(user_cnt), 0)::BIGINT AS user_cnt,
    coalesce(sum(men_cnt), 0)::BIGINT AS men_cnt,
    coalesce(sum(women_cnt), 0)::BIGINT AS women_cnt
FROM ({{watched_products}})
LEFT JOIN (SELECT DISTINCT product_id, city_id FROM ({{below_average_offers}})) USING (product_id)
LEFT JOIN (SELECT city_id, {{head_counts}} FROM ({{city_users}}) GROUP BY city_id) USING (city_id)
GROUP BY product_id
