SELECT ranges.city_id, low.product_id AS min_product_id, min_price, high.product_id AS max_product_id, max_price
FROM ({{city_price_ranges}}) AS ranges
JOIN prices AS low ON low.city_id = ranges.city_id AND low.price = min_price
JOIN prices AS high ON high.city_id = ranges.city_id AND high.price = max_price
