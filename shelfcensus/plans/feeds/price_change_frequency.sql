WITH weekly AS ({{weekly_offers}}),
earlier AS (SELECT city_id, product_id, week_start + 7 AS week_start, price AS old_price FROM weekly)
SELECT
    product_id,
    count(*) AS compared_cnt,
    count(*) FILTER (price > old_price) AS rise_cnt,
    count(*) FILTER (price < old_price) AS cut_cnt,
    (rise_cnt + cut_cnt) / compared_cnt AS change_share,
    exp(avg(ln(price / old_price)) FILTER (price > old_price)) AS rise_ratio,
    exp(avg(ln(price / old_price)) FILTER (price < old_price)) AS cut_ratio
FROM weekly
JOIN earlier USING (city_id, product_id, week_start)
GROUP BY product_id
