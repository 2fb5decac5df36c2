WITH starts AS (
    SELECT *
    FROM ({{counting_updates}})
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER history OR lag(city_id) OVER history IS DISTINCT FROM city_id
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to FROM starts
)
SELECT user_id, changed_at AS valid_from, valid_to, city_id FROM periods WHERE NOT is_deleted
