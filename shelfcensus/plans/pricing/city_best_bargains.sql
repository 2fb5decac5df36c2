WITH bargains AS (
    SELECT
        *,
        (lowest_amount * 1000000000)::HUGEINT AS part,
        (price_avg::DECIMAL(20, 2) * 1000000000)::HUGEINT AS whole,
        ((20000 * part + whole) // (2 * whole))::DOUBLE / 10000 AS price_ratio
    FROM ({{watched_city_prices}})
    JOIN ({{watched_price_stats}}) USING (product_id)
    WHERE lowest < price_avg
)
SELECT
    city_id,
    (row_number() OVER (PARTITION BY city_id ORDER BY price_ratio, product_id))::INT AS bargain_no,
    product_id,
    lowest AS price,
    price_avg,
    price_ratio
FROM bargains
QUALIFY bargain_no <= 10
