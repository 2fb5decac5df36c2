WITH profiles AS ({{recipe_city_demography}})
{{attained_extremes}}
