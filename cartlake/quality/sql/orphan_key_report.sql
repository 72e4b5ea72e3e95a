WITH dangling (relation, id_value, landed_at) AS (
    SELECT 'orders.customer_id', customer_id, landed_at FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'reviews.customer_id', customer_id, landed_at FROM raw_reviews ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items.product_id', product_id, landed_at
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'reviews.product_id', product_id, landed_at FROM raw_reviews ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'order_items.order_id', order_id, landed_at FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
)
SELECT relation, id_value, count(*) AS row_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM dangling GROUP BY relation, id_value
