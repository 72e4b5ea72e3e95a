WITH labelled (dataset, label, measure) AS (
    SELECT 'customers_clean', age_group, age::DOUBLE FROM parsed_customers
    UNION ALL SELECT 'products_clean', price_category, price FROM parsed_products
    UNION ALL SELECT 'orders_clean', strftime(order_date, '%Y-%m'), total_amount FROM parsed_orders
    UNION ALL SELECT 'order_items_clean', NULL, total_price FROM parsed_lines
    UNION ALL SELECT 'reviews_clean', rating_category, rating FROM parsed_reviews
)
SELECT dataset, label, count(*) AS row_count, {finite_sum measure} AS control_total
FROM labelled GROUP BY dataset, label
