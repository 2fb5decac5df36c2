-- A select list over rows of aged_users, which may have been outer-joined.
count(is_user) AS user_cnt,
count(*) FILTER (gender = 1) AS men_cnt,
count(*) FILTER (gender = 2) AS women_cnt
