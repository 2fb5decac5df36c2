SELECT DISTINCT city_id FROM ({{below_average_offers}})
