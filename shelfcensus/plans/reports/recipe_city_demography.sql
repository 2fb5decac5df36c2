-- The report counts rows that bear a name, whether or not they found a user.
WITH joined AS (
    SELECT city_name, users.city_id AS place, city_name AS is_user, gender, age
    FROM ({{cheap_city_codes}})
    LEFT JOIN ({{aged_users}}) AS users ON users.city_id = ok_city_id
)
SELECT city_name, {{profile_figures}}
FROM joined
GROUP BY city_name, place
