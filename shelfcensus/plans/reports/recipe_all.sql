SELECT 'price_stat' AS report, * FROM ({{recipe_price_report}})
UNION ALL BY NAME
SELECT 'city_demography' AS report, * FROM ({{recipe_city_demography}})
UNION ALL BY NAME
SELECT 'product_stat' AS report, * FROM ({{recipe_city_price_spread}})
