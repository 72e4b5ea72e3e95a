SELECT * FROM parsed_orders
