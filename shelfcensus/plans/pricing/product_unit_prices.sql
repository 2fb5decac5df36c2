WITH stated AS (
    SELECT
        product_id,
        regexp_extract(
            lower(product_name),
            ',[\t\p{Zs}]+([0-9]+(?:[.,][0-9]+)?)?[\t\p{Zs}]*(кг|г|л|мл|шт|м²)(?:\PL|$)',
            ['number', 'abbreviation']
        ) AS pack
    FROM products
), units(abbreviation, unit, parts) AS (
    VALUES ('кг', 'kg', 1), ('г', 'kg', 1000), ('л', 'l', 1), ('мл', 'l', 1000), ('шт', 'piece', 1), ('м²', 'm2', 1)
), medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM prices
    WHERE isfinite(price) AND price > 0
    GROUP BY product_id
)
SELECT DISTINCT
    product_id,
    unit,
    coalesce(replace(nullif(pack.number, ''), ',', '.')::DOUBLE, 1) / parts AS pack_size,
    median_price,
    median_price / pack_size AS unit_price
FROM stated
JOIN units ON units.abbreviation = pack.abbreviation
JOIN medians USING (product_id)
WHERE pack_size > 0
