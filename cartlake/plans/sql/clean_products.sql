SELECT * FROM parsed_products
