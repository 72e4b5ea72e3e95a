SELECT customer_id, {cents spent} AS total_spent, order_count,
    {cents spent / nullif(order_count, 0)} AS ave_order_value, first_order, last_order
FROM (
    SELECT customer_id, {sum total_amount} AS spent, count(total_amount) AS order_count,
        min(order_date) AS first_order, max(order_date) AS last_order
    FROM parsed_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
