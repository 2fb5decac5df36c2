SELECT user_id, birth_date, try_cast(age AS INT) AS age FROM ({{aged_users}})
