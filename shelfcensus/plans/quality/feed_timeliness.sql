WITH feeds AS (
    SELECT 'price_updates' AS feed, update_id, observed_at AS happened_at, received_at FROM price_updates
    UNION ALL
    SELECT 'demography_updates', update_id, changed_at, received_at FROM demography_updates
), delays AS (
    SELECT *, (epoch_us(received_at) - epoch_us(happened_at)) / 3600000000 AS delay FROM feeds
)
SELECT
    feed,
    date_trunc('week', make_timestamp(epoch_us(happened_at)))::DATE AS week_start,
    count(DISTINCT update_id) AS update_cnt,
    count(*) - update_cnt AS redelivered_cnt,
    count(DISTINCT update_id) FILTER (delay > 24) AS day_late_cnt,
    count(DISTINCT update_id) FILTER (delay > 168) AS week_late_cnt,
    max(delay) AS max_delay_hours
FROM delays
GROUP BY feed, week_start
