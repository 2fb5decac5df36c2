WITH links (source, target) AS (
    VALUES
        ('prices.city_id', 'cities.city_id'),
        ('prices.city_id', 'city_codes.rs_city_id'),
        ('prices.product_id', 'products.product_id'),
        ('watchlist.product_id', 'prices.product_id'),
        ('demography.city_id', 'city_codes.ok_city_id'),
        ('city_codes.ok_city_id', 'demography.city_id'),
        ('demography.country_id', 'countries.country_id')
), cells (origin, id) AS (
    SELECT 'prices.city_id', city_id FROM prices
    UNION ALL SELECT 'prices.product_id', product_id FROM prices
    UNION ALL SELECT 'cities.city_id', city_id FROM cities
    UNION ALL SELECT 'city_codes.rs_city_id', rs_city_id FROM city_codes
    UNION ALL SELECT 'city_codes.ok_city_id', ok_city_id FROM city_codes
    UNION ALL SELECT 'products.product_id', product_id FROM products
    UNION ALL SELECT 'watchlist.product_id', product_id FROM watchlist
    UNION ALL SELECT 'demography.city_id', city_id FROM demography
    UNION ALL SELECT 'demography.country_id', country_id FROM demography
    UNION ALL SELECT 'countries.country_id', country_id FROM countries
), found AS (
    SELECT origin AS target, id, count(*) AS matches FROM cells GROUP BY origin, id
)
SELECT
    source,
    target,
    count(origin) AS row_cnt,
    count(origin) - count(id) AS null_cnt,
    count(id) FILTER (matches IS NULL) AS orphan_cnt,
    count(DISTINCT id) FILTER (matches IS NULL) AS orphan_key_cnt,
    count(id) FILTER (matches > 1) AS multi_cnt
FROM links
LEFT JOIN cells ON origin = source
LEFT JOIN found USING (target, id)
GROUP BY source, target
