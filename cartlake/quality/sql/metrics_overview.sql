SELECT 'customer_metrics' AS metric, customer_id AS metric_key, total_spent AS revenue, order_count
FROM {result customer_metrics}
UNION ALL
SELECT 'product_metrics', product_id, total_revenue, number_of_orders FROM {result product_metrics}
UNION ALL
SELECT 'monthly_sales', order_year * 100 + order_month, total_revenue, order_count FROM {result monthly_sales}
