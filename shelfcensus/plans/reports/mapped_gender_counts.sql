SELECT ok_city_id, rs_city_id, {{head_counts}}
FROM city_codes
LEFT JOIN ({{aged_users}}) ON city_id = ok_city_id
GROUP BY ok_city_id, rs_city_id
