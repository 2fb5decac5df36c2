WITH profiles AS ({{inhabited_city_profiles}})
SELECT criterion, city_id, extreme_value, user_cnt FROM ({{attained_extremes}})
