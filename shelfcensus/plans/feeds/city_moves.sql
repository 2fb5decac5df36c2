WITH steps AS (
    SELECT user_id, lag(rs_city_id) OVER history AS from_city_id, rs_city_id AS to_city_id
    FROM ({{counting_updates}})
    LEFT JOIN city_codes ON ok_city_id = CASE WHEN NOT is_deleted THEN city_id END
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
)
SELECT from_city_id, to_city_id, count(*) AS move_cnt, count(DISTINCT user_id) AS user_cnt
FROM steps
WHERE from_city_id <> to_city_id
GROUP BY from_city_id, to_city_id
