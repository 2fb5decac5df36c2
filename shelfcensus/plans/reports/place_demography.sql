SELECT city_id AS ok_city_id, {{profile_figures}}
FROM ({{aged_users}})
WHERE city_id IS NOT NULL
GROUP BY city_id
