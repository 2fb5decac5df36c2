SELECT product_id, count(amount) AS price_cnt, {{price_figures}}
FROM (SELECT DISTINCT product_id FROM watchlist)
LEFT JOIN ({{finite_prices}}) USING (product_id)
GROUP BY product_id
