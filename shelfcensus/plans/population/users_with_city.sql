SELECT user_id, demography.city_id AS ok_city_id, rs_city_id, city_name, country_name
FROM demography
LEFT JOIN city_codes ON city_codes.ok_city_id = demography.city_id
LEFT JOIN cities ON cities.city_id = rs_city_id
LEFT JOIN countries USING (country_id)
