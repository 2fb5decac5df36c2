SELECT *
FROM demography_updates
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
