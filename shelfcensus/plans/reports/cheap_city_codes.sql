SELECT city_id, nullif(city_name, '') AS city_name, ok_city_id
FROM ({{cheap_city_ids}})
LEFT JOIN cities USING (city_id)
LEFT JOIN city_codes ON rs_city_id = city_id
