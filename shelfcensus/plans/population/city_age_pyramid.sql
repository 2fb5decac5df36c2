SELECT *, user_cnt / sum(user_cnt) OVER (PARTITION BY city_id) AS city_share
FROM (
    SELECT city_id, CASE WHEN age >= 0 THEN least(age // 5 * 5, 100)::INT END AS age_from, {{head_counts}}
    FROM ({{city_users}})
    GROUP BY city_id, age_from
)
