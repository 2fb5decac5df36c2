WITH RECURSIVE passes AS (
    SELECT product_id, count(*) AS price_cnt, count(*) + 1 AS before_cnt, list(price) AS kept
    FROM prices
    WHERE isfinite(price) AND product_id IN (SELECT product_id FROM watchlist)
    GROUP BY product_id
    UNION ALL
    SELECT product_id, price_cnt, len(kept), [price FOR price IN kept IF abs(price - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * coalesce(list_stddev_samp(kept), 0) + 1e-9 AS reach FROM passes)
    WHERE len(kept) < before_cnt
)
SELECT
    product_id,
    len(kept) AS kept_cnt,
    price_cnt - len(kept) AS dropped_cnt,
    list_min(kept) AS min_price,
    list_max(kept) AS max_price,
    list_avg(kept) AS price_avg
FROM passes
WHERE len(kept) = before_cnt
