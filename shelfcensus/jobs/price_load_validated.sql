WITH split AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, ';')] AS fields
    FROM price_lines
), parsed AS (
    SELECT
        line_id,
        [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END FOR field IN fields] AS ids,
        CASE
            WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(fields[3]) AS DOUBLE)
        END AS amount,
        CASE
            WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN ids[1] IS NULL THEN 'bad_city'
            WHEN ids[2] IS NULL THEN 'bad_product'
            WHEN isfinite(amount) AND amount > 0 THEN 'ok'
            ELSE 'bad_price'
        END AS status
    FROM split
)
SELECT line_id, status, ids[1] AS city_id, ids[2] AS product_id, amount AS price FROM parsed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'ok'
