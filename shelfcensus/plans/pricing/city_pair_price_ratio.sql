WITH sold AS ({{watched_city_prices}})
SELECT
    a.city_id AS city_a,
    b.city_id AS city_b,
    count(*) AS shared_cnt,
    count(*) FILTER (a.lowest < b.lowest) AS a_cheaper_cnt,
    count(*) FILTER (a.lowest > b.lowest) AS b_cheaper_cnt,
    exp(avg(ln(a.lowest / b.lowest))) AS price_ratio
FROM sold AS a
JOIN sold AS b ON a.product_id = b.product_id AND a.city_id < b.city_id
GROUP BY a.city_id, b.city_id
