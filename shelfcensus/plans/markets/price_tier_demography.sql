WITH graded AS (
    SELECT city_id, least(5 * count(*) FILTER (price < price_avg) // count(*), 4)::INT AS tier
    FROM ({{finite_prices}})
    JOIN ({{watched_price_stats}}) USING (product_id)
    WHERE city_id IS NOT NULL
    GROUP BY city_id
)
SELECT tier, count(DISTINCT city_id) AS city_cnt, {{head_counts}}, avg(age) AS age_avg
FROM graded
LEFT JOIN ({{city_users}}) USING (city_id)
GROUP BY tier
