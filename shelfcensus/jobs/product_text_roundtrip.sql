SELECT nullif(product_name, '') AS product_name, product_id FROM products
