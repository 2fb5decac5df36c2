WITH merged_prices AS (
    SELECT * EXCLUDE (update_id) FROM ({{price_upsert}})
), merged_users AS (
    SELECT * EXCLUDE (update_id) FROM ({{demography_upsert}})
), editions AS (
    SELECT *, false AS is_new FROM ({{recipe_all}})
    UNION ALL
    SELECT *, true FROM (WITH prices AS (FROM merged_prices), demography AS (FROM merged_users) {{recipe_all}})
)
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_cnt, count(*) FILTER (is_new) AS new_cnt
FROM editions
GROUP BY ALL
HAVING old_cnt <> new_cnt
