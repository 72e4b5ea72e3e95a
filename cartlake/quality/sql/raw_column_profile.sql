WITH cells (table_name, column_name, cell, parsed) AS (
    SELECT 'raw_customers', 'date_of_birth', date_of_birth, epoch({time date_of_birth}) FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'registration_date', registration_date, epoch({time registration_date})
        FROM raw_customers
    UNION ALL SELECT 'raw_products', 'price', price, {number price} FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_date', order_date, epoch({time order_date}) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'total_amount', total_amount, {number total_amount} FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'quantity', quantity, {number quantity} FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'unit_price', unit_price, {number unit_price} FROM raw_order_items
    UNION ALL SELECT 'raw_reviews', 'review_date', review_date, epoch({time review_date}) FROM raw_reviews
    UNION ALL SELECT 'raw_reviews', 'rating', rating, {number rating} FROM raw_reviews
), counted AS (
    SELECT *, count(*) AS n, {text cell} IS NOT NULL AND parsed IS NULL AS rejected
    FROM cells GROUP BY table_name, column_name, cell, parsed
)
SELECT table_name, column_name, sum(n)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER ({text cell} IS NULL), 0)::BIGINT AS missing_values,
    coalesce(sum(n) FILTER (parsed IS NOT NULL), 0)::BIGINT AS parsed_values,
    coalesce(sum(n) FILTER (rejected), 0)::BIGINT AS rejected_values,
    count(DISTINCT parsed) AS distinct_values,
    first(cell ORDER BY n DESC, cell) FILTER (rejected) AS top_rejected
FROM counted GROUP BY table_name, column_name
