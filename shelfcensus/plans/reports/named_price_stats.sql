SELECT stats.*, product_name
FROM ({{recipe_price_report}}) AS stats
LEFT JOIN products USING (product_id)
