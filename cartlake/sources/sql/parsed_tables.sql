-- The exports as cleaned, and one row per order, product and customer with its least values.
WITH parsed_customers AS (
    SELECT *, {age_group age} AS age_group
    FROM (
        SELECT customer_id, {strip lower({text email})} AS email, {time date_of_birth} AS date_of_birth,
            {time registration_date} AS registration_date, {text full_name} AS full_name, {text phone} AS phone,
            {text city} AS city, landed_at, {age {time date_of_birth}} AS age
        FROM raw_customers
    )
), catalogues AS (
    SELECT is_new, product_id, {strip {text product_name}} AS product_name, {text category} AS category,
        {number price} AS price, {text description} AS description
    FROM (SELECT false AS is_new, * FROM raw_products UNION ALL SELECT true, * FROM incoming_products)
), parsed_products AS (
    SELECT * EXCLUDE (is_new), {price_category price} AS price_category FROM catalogues WHERE NOT is_new
), all_orders AS (
    SELECT is_new, order_id, customer_id, {time order_date} AS order_date, {number total_amount} AS total_amount,
        {text order_status} AS order_status, landed_at
    FROM (
        SELECT false AS is_new, * FROM raw_orders
        UNION ALL
        SELECT true, * FROM incoming_orders WHERE {text order_date} IS NULL OR {time order_date} IS NOT NULL
    )
), parsed_orders AS (
    SELECT * EXCLUDE (is_new), month(order_date)::INT AS order_month, year(order_date)::INT AS order_year
    FROM all_orders WHERE NOT is_new
), parsed_lines AS (
    SELECT *, nullif(quantity * unit_price, 'NaN'::DOUBLE) AS total_price
    FROM (
        SELECT order_id, product_id, {number quantity} AS quantity, {number unit_price} AS unit_price, landed_at
        FROM raw_order_items
    )
), parsed_reviews AS (
    SELECT *, CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 3.5 THEN 'Good'
        WHEN rating >= 2.5 THEN 'Average' ELSE 'Poor' END AS rating_category
    FROM (
        SELECT review_id, product_id, customer_id, {time review_date} AS review_date, {number rating} AS rating,
            {text review_text} AS review_text, landed_at
        FROM raw_reviews
    )
), one_order AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date
    FROM parsed_orders WHERE order_id IS NOT NULL GROUP BY order_id
), one_product AS (
    SELECT product_id, min(category) AS category, min(price) AS price
    FROM parsed_products WHERE product_id IS NOT NULL GROUP BY product_id
), one_customer AS (
    SELECT customer_id, {age_group max(age)} AS age_group, min(nullif(email, '')) AS email,
        min(registration_date) AS registration_date
    FROM parsed_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
