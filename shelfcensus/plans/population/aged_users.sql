-- Day 19291 is the report day, 2022-10-26.
SELECT *, true AS is_user, round((19291 - birth_date::HUGEINT) / 365)::BIGINT AS age
FROM demography
