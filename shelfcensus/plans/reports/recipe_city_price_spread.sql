SELECT *
FROM ({{registered_city_spreads}})
WHERE city_name IN (SELECT city_name FROM ({{extreme_report_rows}}))
