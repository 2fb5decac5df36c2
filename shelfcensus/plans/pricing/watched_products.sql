SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL
