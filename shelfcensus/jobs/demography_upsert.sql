SELECT user_id, create_date, birth_date, gender, country_id, city_id, login_region, update_id
FROM demography_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
UNION ALL BY NAME
SELECT * FROM demography ANTI JOIN demography_updates USING (user_id)
