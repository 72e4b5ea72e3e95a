SELECT order_year, order_month, {cents {sum total_amount}} AS total_revenue, count(order_id) AS order_count
FROM parsed_orders WHERE order_date IS NOT NULL GROUP BY order_year, order_month
