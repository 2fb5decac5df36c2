WITH winners AS ({{winning_price_updates}})
SELECT city_id, product_id, price, update_id FROM winners WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * FROM prices ANTI JOIN winners USING (city_id, product_id)
