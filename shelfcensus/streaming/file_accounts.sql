SELECT
    file_name,
    count(*) FILTER (status = 'ok') AS loaded_cnt,
    count(*) FILTER (status <> 'ok') AS rejected_cnt,
    coalesce(sum(price), 0) AS price_sum
FROM price_lines
JOIN ({{price_load_validated}}) USING (line_id)
GROUP BY file_name
