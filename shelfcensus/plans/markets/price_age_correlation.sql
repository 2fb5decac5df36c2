SELECT
    product_id,
    count(*) AS city_cnt,
    CASE WHEN count(DISTINCT lowest) > 1 AND count(DISTINCT age_avg) > 1 THEN corr(lowest, age_avg) END AS age_corr,
    CASE WHEN count(DISTINCT lowest) > 1 AND count(DISTINCT men_share) > 1 THEN corr(lowest, men_share) END AS men_corr
FROM ({{watched_city_prices}})
JOIN ({{city_traits}}) USING (city_id)
GROUP BY product_id
HAVING count(*) >= 3
