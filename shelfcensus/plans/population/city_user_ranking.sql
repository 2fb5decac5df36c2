SELECT
    *,
    row_number() OVER ranking AS place_no,
    sum(user_cnt) OVER ranking / sum(user_cnt) OVER () AS cumulative_share
FROM (
    SELECT ok_city_id, city_name, count(*) AS user_cnt
    FROM ({{users_with_city}})
    WHERE ok_city_id IS NOT NULL
    GROUP BY ok_city_id, city_name
)
WINDOW ranking AS (ORDER BY user_cnt DESC, city_name NULLS LAST, ok_city_id)
