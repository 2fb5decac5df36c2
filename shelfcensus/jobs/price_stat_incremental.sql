WITH feed AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month FROM price_updates
), deliveries AS (
    SELECT DISTINCT received_month AS delivery_month FROM feed
), winners AS (
    SELECT *
    FROM deliveries
    JOIN feed ON received_month <= delivery_month
    WHERE city_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY delivery_month, city_id, product_id ORDER BY observed_at DESC, update_id DESC
    )
), states AS (
    SELECT delivery_month, product_id, price FROM winners WHERE NOT is_deleted
    UNION ALL
    SELECT delivery_month, product_id, price
    FROM (FROM deliveries, prices)
    ANTI JOIN winners USING (delivery_month, city_id, product_id)
), amounts AS (
    SELECT *, price::VARCHAR::DECIMAL(28, 9) AS amount FROM states WHERE isfinite(price)
)
SELECT delivery_month, product_id, count(amount) AS price_cnt, {{price_figures}}
FROM (FROM deliveries, ({{watched_products}}))
LEFT JOIN amounts USING (delivery_month, product_id)
GROUP BY delivery_month, product_id
