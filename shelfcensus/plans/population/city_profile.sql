SELECT city_id, city_name, {{profile_figures}}
FROM cities
LEFT JOIN ({{city_users}}) USING (city_id)
GROUP BY city_id, city_name
