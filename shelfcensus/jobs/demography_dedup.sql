SELECT
    * EXCLUDE (copies),
    (sum(copies) OVER (PARTITION BY user_id))::BIGINT AS row_cnt,
    count(*) OVER (PARTITION BY user_id) AS version_cnt
FROM (SELECT *, count(*) AS copies FROM demography WHERE user_id IS NOT NULL GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY
        list_count([create_date, birth_date, gender, country_id, city_id, login_region]) DESC,
        create_date NULLS FIRST,
        birth_date NULLS FIRST,
        gender NULLS FIRST,
        country_id NULLS FIRST,
        city_id NULLS FIRST,
        login_region NULLS FIRST
)
