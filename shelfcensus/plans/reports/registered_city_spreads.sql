SELECT
    city_name,
    nullif(low.product_name, '') AS cheapest_product_name,
    nullif(high.product_name, '') AS most_expensive_product_name,
    {{price_difference}}
FROM ({{extreme_price_rows}})
JOIN cities USING (city_id)
LEFT JOIN products AS low ON low.product_id = min_product_id
LEFT JOIN products AS high ON high.product_id = max_product_id
