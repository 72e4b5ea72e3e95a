SELECT customer_id, {sum total_amount} AS total_spent, count(total_amount) AS order_count,
    {sum total_amount} / nullif(count(total_amount), 0) AS ave_order_value,
    min(order_date) AS first_order, max(order_date) AS last_order
FROM all_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
