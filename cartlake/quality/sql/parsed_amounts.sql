SELECT order_id, total_amount AS raw_total_amount, {number total_amount} AS total_amount FROM raw_orders
