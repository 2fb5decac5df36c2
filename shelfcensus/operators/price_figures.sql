-- A select list over the decimal column "amount". The mean is rounded in whole numbers.
round(min(amount), 2)::DOUBLE AS min_price,
round(max(amount), 2)::DOUBLE AS max_price,
(
    sign(sum(amount))
    * ((floor(abs(sum(amount)) * 200)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
)::DOUBLE / 100 AS price_avg
