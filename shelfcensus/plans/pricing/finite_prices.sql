-- The rows with a finite price, and that price as a decimal amount.
SELECT *, price::VARCHAR::DECIMAL(28, 9) AS amount
FROM prices
WHERE isfinite(price)
