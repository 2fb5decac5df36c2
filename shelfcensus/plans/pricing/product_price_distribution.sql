WITH gathered AS (
    SELECT
        product_id,
        count(*) AS price_cnt,
        count(DISTINCT city_id) AS city_cnt,
        list(price ORDER BY price) AS sorted,
        stddev_samp(price) AS price_stddev
    FROM prices
    WHERE product_id IS NOT NULL AND isfinite(price)
    GROUP BY product_id
)
SELECT
    product_id,
    price_cnt,
    city_cnt,
    sorted[(price_cnt + 3) // 4] AS q1,
    sorted[(price_cnt + 1) // 2] AS median,
    sorted[(3 * price_cnt + 3) // 4] AS q3,
    price_stddev
FROM gathered
