SELECT
    ok_city_id,
    ((200 * men_cnt + user_cnt) // nullif(2 * user_cnt, 0)) / 100 AS men_share,
    ((200 * women_cnt + user_cnt) // nullif(2 * user_cnt, 0)) / 100 AS women_share,
    ((200 * (user_cnt - men_cnt - women_cnt) + user_cnt) // nullif(2 * user_cnt, 0)) / 100 AS other_share
FROM ({{mapped_gender_counts}})
