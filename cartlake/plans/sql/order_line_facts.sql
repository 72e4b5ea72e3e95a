SELECT order_id, product_id, quantity, unit_price, total_price, customer_id, order_date, age_group, category,
    price AS list_price
FROM parsed_lines
LEFT JOIN one_order USING (order_id)
LEFT JOIN one_customer USING (customer_id)
LEFT JOIN one_product USING (product_id)
