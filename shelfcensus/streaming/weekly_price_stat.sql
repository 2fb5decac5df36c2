WITH observations AS (
    SELECT
        *,
        epoch_us(received_at) - epoch_us(observed_at) > 168 * 3600000000 AS is_late,
        CASE WHEN NOT is_late THEN price::VARCHAR::DECIMAL(28, 9) END AS amount
    FROM ({{dated_price_updates}})
    WHERE NOT is_deleted AND product_id IS NOT NULL AND isfinite(price)
)
SELECT
    observed_week AS week_start,
    product_id,
    count(amount) AS price_cnt,
    count(*) FILTER (is_late) AS late_cnt,
    {{price_figures}}
FROM observations
GROUP BY observed_week, product_id
