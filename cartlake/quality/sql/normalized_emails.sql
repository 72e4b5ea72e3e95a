SELECT customer_id, email AS raw_email, {strip lower({text email})} AS email FROM raw_customers
