WITH months AS (
    SELECT
        city_id,
        CASE
            WHEN create_date >= 0 AND create_date // 86400000 <= 19291
            THEN date_trunc('month', epoch_ms(create_date))::DATE
        END AS signup_month,
        {{head_counts}}
    FROM ({{city_users}})
    GROUP BY city_id, signup_month
)
SELECT *, CASE WHEN signup_month IS NOT NULL THEN sum(user_cnt) OVER so_far END::BIGINT AS running_cnt
FROM months
WINDOW so_far AS (PARTITION BY city_id ORDER BY signup_month NULLS LAST)
