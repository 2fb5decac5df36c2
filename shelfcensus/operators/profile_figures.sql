-- A select list over rows of aged_users. The mean and the shares are rounded in whole numbers.
count(is_user) AS user_cnt,
{{rounded_mean_age}} AS age_avg,
count(*) FILTER (gender = 1) AS men_cnt,
count(*) FILTER (gender = 2) AS women_cnt,
((200 * men_cnt + user_cnt) // nullif(2 * user_cnt, 0)) / 100 AS men_share,
((200 * women_cnt + user_cnt) // nullif(2 * user_cnt, 0)) / 100 AS women_share
