SELECT * FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS id_value, count(*) AS row_count,
        count(DISTINCT (email, date_of_birth, registration_date, full_name, phone, city)) AS version_count
    FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT 'raw_products', product_id, count(*), count(DISTINCT (product_name, category, price, description))
    FROM raw_products GROUP BY product_id
    UNION ALL
    SELECT 'raw_orders', order_id, count(*), count(DISTINCT (customer_id, order_date, total_amount, order_status))
    FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'raw_reviews', review_id, count(*),
        count(DISTINCT (product_id, customer_id, review_date, rating, review_text))
    FROM raw_reviews GROUP BY review_id
)
WHERE id_value IS NOT NULL AND row_count > 1
