WITH split AS (
    SELECT
        *,
        [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, chr(9))] AS fields
    FROM demography_lines
), digits AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN field END FOR field IN fields] AS numbers
    FROM split
)
SELECT
    line_id,
    line_text,
    fields,
    try_cast(numbers[1] AS BIGINT) AS user_id,
    try_cast(numbers[2] AS BIGINT) AS create_date,
    try_cast(numbers[3] AS BIGINT) AS birth_date,
    try_cast(numbers[4] AS TINYINT) AS gender,
    try_cast(numbers[5] AS BIGINT) AS country_id,
    try_cast(numbers[6] AS BIGINT) AS city_id,
    try_cast(numbers[7] AS SMALLINT) AS login_region
FROM digits
