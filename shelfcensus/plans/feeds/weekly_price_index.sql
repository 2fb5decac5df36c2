WITH weekly AS ({{weekly_offers}}),
ratios AS (
    SELECT
        this.city_id,
        this.week_start,
        count(earlier.price) AS matched_cnt,
        coalesce(exp(avg(ln(this.price / earlier.price))), 1) AS week_ratio
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
        ON earlier.city_id = this.city_id
        AND earlier.product_id = this.product_id
        AND earlier.week_start = this.week_start - 7
    GROUP BY this.city_id, this.week_start
)
SELECT *, 100 * product(week_ratio) OVER (PARTITION BY city_id ORDER BY week_start) AS price_index
FROM ratios
