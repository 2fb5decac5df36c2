SELECT ok_city_id, rs_city_id, nullif(count(gender), 0) AS men_cnt, {{rounded_mean_age}} AS age_avg
FROM city_codes
LEFT JOIN ({{aged_users}}) ON city_id = ok_city_id AND gender = 1
GROUP BY ok_city_id, rs_city_id
