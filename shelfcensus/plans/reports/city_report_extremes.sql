SELECT max(age_avg) AS oldest, min(age_avg) AS youngest, max(men_share) AS most_men, max(women_share) AS most_women
FROM ({{recipe_city_demography}})
