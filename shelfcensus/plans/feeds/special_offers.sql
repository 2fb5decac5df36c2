WITH weekly AS ({{weekly_offers}}),
earlier AS (SELECT city_id, product_id, week_start + 7 AS week_start, price AS old_price FROM weekly),
later AS (SELECT city_id, product_id, week_start - 7 AS week_start, price AS new_price FROM weekly)
SELECT
    weekly.*,
    least(old_price, new_price) AS regular_price,
    round(regular_price::VARCHAR::DECIMAL(28, 9) - price::VARCHAR::DECIMAL(28, 9), 2)::DOUBLE AS saving
FROM weekly
JOIN earlier USING (city_id, product_id, week_start)
JOIN later USING (city_id, product_id, week_start)
WHERE price::VARCHAR::DECIMAL(28, 9) <= 0.9 * regular_price::VARCHAR::DECIMAL(28, 9)
