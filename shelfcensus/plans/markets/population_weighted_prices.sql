WITH met AS (
    SELECT *
    FROM ({{watched_city_prices}})
    JOIN (SELECT city_id, count(*) AS users FROM ({{city_users}}) GROUP BY city_id) USING (city_id)
)
SELECT
    product_id,
    count(city_id) AS city_cnt,
    coalesce(sum(users), 0)::BIGINT AS user_cnt,
    avg(mean) AS plain_avg,
    sum(mean * users) / sum(users) AS weighted_avg
FROM ({{watched_products}})
LEFT JOIN met USING (product_id)
GROUP BY product_id
