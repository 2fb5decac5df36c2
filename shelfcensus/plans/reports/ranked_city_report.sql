SELECT *, row_number() OVER (ORDER BY user_cnt DESC, city_name, age_avg, men_cnt, women_cnt) AS line_no
FROM ({{recipe_city_demography}})
