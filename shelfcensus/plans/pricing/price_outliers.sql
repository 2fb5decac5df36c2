WITH medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM prices
    WHERE isfinite(price) AND price > 0
    GROUP BY product_id
)
SELECT
    city_id,
    product_id,
    price,
    median_price,
    CASE
        WHEN price <= 0 THEN 'not_positive'
        WHEN 4 * price < median_price THEN 'too_low'
        WHEN price > 4 * median_price THEN 'too_high'
    END AS reason
FROM prices
LEFT JOIN medians USING (product_id)
WHERE product_id IS NOT NULL AND isfinite(price) AND reason IS NOT NULL
