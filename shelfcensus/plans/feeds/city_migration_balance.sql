WITH moves AS ({{city_moves}}),
ends AS (
    SELECT to_city_id AS city_id, from_city_id AS origin, move_cnt AS arrivals, 0 AS departures FROM moves
    UNION ALL
    SELECT from_city_id, NULL, 0, move_cnt FROM moves
)
SELECT
    city_id,
    sum(arrivals)::BIGINT AS arrival_cnt,
    sum(departures)::BIGINT AS departure_cnt,
    arrival_cnt - departure_cnt AS net_cnt,
    first(origin ORDER BY arrivals DESC, origin) AS main_origin_id
FROM ends
GROUP BY city_id
