WITH old AS (
    SELECT city_id, product_id, count(*) AS cnt, avg(price) AS mean, list(DISTINCT price ORDER BY price) AS prices
    FROM ({{offers}})
    GROUP BY city_id, product_id
), new AS (
    SELECT city_id, product_id, count(*) AS cnt, avg(price) AS mean, list(DISTINCT price ORDER BY price) AS prices
    FROM ({{price_load_validated}})
    WHERE status = 'ok'
    GROUP BY city_id, product_id
)
SELECT
    city_id,
    product_id,
    CASE
        WHEN old.cnt IS NULL THEN 'added'
        WHEN new.cnt IS NULL THEN 'missing'
        WHEN old.prices = new.prices THEN 'same'
        ELSE 'changed'
    END AS status,
    coalesce(old.cnt, 0) AS old_cnt,
    coalesce(new.cnt, 0) AS new_cnt,
    old.mean AS old_price,
    new.mean AS new_price
FROM old
FULL JOIN new USING (city_id, product_id)
