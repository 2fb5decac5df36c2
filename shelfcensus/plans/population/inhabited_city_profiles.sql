SELECT city_id, {{profile_figures}}
FROM ({{city_users}})
GROUP BY city_id
