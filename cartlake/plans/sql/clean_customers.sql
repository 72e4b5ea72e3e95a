SELECT * FROM parsed_customers
