SELECT DISTINCT
    city_id,
    min_product_id AS cheapest_product_id,
    max_product_id AS dearest_product_id,
    min_price,
    max_price,
    {{price_difference}}
FROM ({{extreme_price_rows}})
WHERE min_product_id IS NOT NULL AND max_product_id IS NOT NULL
