SELECT customer_id, date_of_birth AS raw_date_of_birth, {age {time date_of_birth}} AS age FROM raw_customers
