SELECT product_id, {cents units} AS total_quantity_sold, {cents revenue} AS total_revenue, number_of_orders
FROM (
    SELECT product_id, {sum quantity} AS units, {sum total_price} AS revenue, count(order_id) AS number_of_orders
    FROM parsed_lines WHERE product_id IS NOT NULL GROUP BY product_id
)
