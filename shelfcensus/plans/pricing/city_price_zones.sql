WITH RECURSIVE sold AS (
    SELECT city_id, product_id, min(amount) AS amount FROM ({{offers}}) GROUP BY city_id, product_id
), links AS MATERIALIZED (
    SELECT a.city_id, b.city_id AS neighbour
    FROM sold AS a
    JOIN sold AS b ON a.product_id = b.product_id AND a.city_id <> b.city_id
    GROUP BY a.city_id, b.city_id
    HAVING count(*) >= 20
        AND count(*) FILTER (greatest(a.amount, b.amount) <= 1.1 * least(a.amount, b.amount)) >= 0.85 * count(*)
), reached AS (
    SELECT DISTINCT city_id, city_id AS origin FROM sold
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (city_id)
), zoned AS (
    SELECT city_id, min(origin) AS zone_id, count(*) AS zone_size FROM reached GROUP BY city_id
)
SELECT city_id, zone_id, zone_size, count(neighbour) AS link_cnt
FROM zoned
LEFT JOIN links USING (city_id)
GROUP BY city_id, zone_id, zone_size
