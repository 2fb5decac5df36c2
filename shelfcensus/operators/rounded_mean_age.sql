(sign(sum(age)) * ((200 * abs(sum(age)) + count(age)) // nullif(2 * count(age), 0)))::DOUBLE / 100
