WITH keyed AS (
    SELECT * FROM ({{dated_price_updates}}) WHERE city_id IS NOT NULL AND product_id IS NOT NULL
), weeks AS (
    SELECT unnest(generate_series(min(observed_week), max(observed_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM keyed
)
SELECT week_start, city_id, product_id, price, observed_at, observed_week < week_start AS carried
FROM weeks
JOIN keyed ON observed_week <= week_start
QUALIFY row_number() OVER (PARTITION BY week_start, city_id, product_id ORDER BY observed_at DESC, update_id DESC) = 1
    AND NOT is_deleted AND isfinite(price)
