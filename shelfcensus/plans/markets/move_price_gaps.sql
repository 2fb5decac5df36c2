WITH steps AS (
    SELECT changed_at, lag(rs_city_id) OVER history AS from_city_id, rs_city_id AS to_city_id
    FROM ({{counting_updates}})
    LEFT JOIN city_codes ON ok_city_id = CASE WHEN NOT is_deleted THEN city_id END
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
), routes AS (
    SELECT
        date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start,
        from_city_id,
        to_city_id,
        count(*) AS move_cnt
    FROM steps
    WHERE from_city_id <> to_city_id
    GROUP BY ALL
), opening AS (
    SELECT week_start, city_id, product_id, price
    FROM (SELECT DISTINCT week_start FROM routes)
    JOIN ({{dated_price_updates}}) ON observed_week < week_start
    WHERE product_id IN (SELECT product_id FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY week_start, city_id, product_id ORDER BY observed_at DESC, update_id DESC) = 1
        AND NOT is_deleted AND isfinite(price) AND price > 0
)
SELECT routes.*, count(goal.price) AS shared_cnt, exp(avg(ln(goal.price) - ln(origin.price))) AS price_ratio
FROM routes
LEFT JOIN opening AS origin ON origin.week_start = routes.week_start AND origin.city_id = from_city_id
LEFT JOIN opening AS goal
    ON goal.week_start = routes.week_start AND goal.city_id = to_city_id AND goal.product_id = origin.product_id
GROUP BY ALL
