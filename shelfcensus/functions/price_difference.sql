round(max_price::VARCHAR::DECIMAL(28, 9) - min_price::VARCHAR::DECIMAL(28, 9), 2)::DOUBLE AS price_difference
