SELECT l.order_id, product_id, total_price, l.landed_at AS line_landed_at, customer_id, order_date,
    o.landed_at AS order_landed_at
FROM parsed_lines l LEFT JOIN parsed_orders o ON l.order_id = o.order_id
    AND o.landed_at BETWEEN l.landed_at - INTERVAL 24 HOURS AND l.landed_at + INTERVAL 24 HOURS
