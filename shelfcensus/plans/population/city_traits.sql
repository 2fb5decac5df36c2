SELECT city_id, count(*) AS user_cnt, sum(age) / count(age) AS age_avg, count(*) FILTER (gender = 1) / count(*) AS men_share
FROM ({{city_users}})
GROUP BY city_id
HAVING count(age) > 0
