WITH exports AS (SELECT order_id, customer_id, order_date, total_amount, order_status FROM parsed_orders)
SELECT DISTINCT * FROM exports WHERE order_id IS NOT NULL
UNION ALL
SELECT * FROM exports WHERE order_id IS NULL
