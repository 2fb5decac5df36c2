WITH rolled_up AS (
    SELECT
        CASE grouping(country_id, login_region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS level,
        country_id,
        login_region,
        {{profile_figures}}
    FROM ({{aged_users}})
    GROUP BY ROLLUP (country_id, login_region)
)
SELECT level, country_id, login_region, country_name, user_cnt, age_avg, men_cnt, women_cnt, men_share, women_share
FROM rolled_up
LEFT JOIN countries USING (country_id)
WHERE user_cnt > 0
