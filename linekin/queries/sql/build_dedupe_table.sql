SELECT * EXCLUDE (text_country) FROM products
