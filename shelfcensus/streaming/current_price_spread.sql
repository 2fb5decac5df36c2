WITH on_sale AS (
    SELECT *, min(price) OVER city AS min_price, max(price) OVER city AS max_price
    FROM ({{winning_price_updates}})
    WHERE NOT is_deleted AND isfinite(price)
    WINDOW city AS (PARTITION BY city_id)
)
SELECT
    city_id,
    count(*) AS product_cnt,
    min_price,
    max_price,
    list(product_id ORDER BY product_id) FILTER (price = min_price) AS cheapest_product_ids,
    list(product_id ORDER BY product_id) FILTER (price = max_price) AS dearest_product_ids,
    {{price_difference}}
FROM on_sale
GROUP BY city_id, min_price, max_price
