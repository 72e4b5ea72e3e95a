SELECT * EXCLUDE (age, age_group) FROM parsed_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY landed_at DESC, email DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        registration_date DESC NULLS LAST, full_name DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST
) = 1
