SELECT users.* REPLACE (rs_city_id AS city_id)
FROM ({{aged_users}}) AS users
JOIN city_codes ON ok_city_id = users.city_id
