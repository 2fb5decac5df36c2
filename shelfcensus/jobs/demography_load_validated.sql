WITH checked AS (
    SELECT
        line_id,
        CASE
            WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN len([field FOR field IN fields IF field <> ''])
                > list_count([user_id, create_date, birth_date, gender, country_id, city_id, login_region])
                THEN 'bad_value'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN birth_date > 19291 THEN 'future_birth'
            ELSE 'ok'
        END AS status,
        * EXCLUDE (line_id, line_text, fields)
    FROM ({{parsed_profile_lines}})
)
SELECT * FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'
