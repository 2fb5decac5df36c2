WITH finite AS (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM prices),
cells AS (
    SELECT 'prices' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR::DECIMAL(38, 9) FROM finite)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'demography', *
    FROM (SELECT COLUMNS(*)::DECIMAL(38, 9) FROM demography)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), listed AS (
    SELECT 'prices' AS table_name, column_name FROM (DESCRIBE prices)
    UNION ALL
    SELECT 'demography', column_name FROM (DESCRIBE demography)
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_cnt,
    row_cnt - count(cell) AS null_cnt,
    count(DISTINCT cell) AS distinct_cnt,
    min(cell)::VARCHAR::DOUBLE AS min_value,
    max(cell)::VARCHAR::DOUBLE AS max_value
FROM listed
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
