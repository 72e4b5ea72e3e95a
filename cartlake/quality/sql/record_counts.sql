WITH loaded (dataset, records) AS (
    SELECT 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'reviews', count(*) FROM raw_reviews
)
SELECT 'load' AS stage, dataset, records FROM loaded
UNION ALL SELECT 'clean', dataset || '_clean', records FROM loaded
UNION ALL SELECT 'metric', 'customer_metrics', count(*) FROM {result customer_metrics}
UNION ALL SELECT 'metric', 'product_metrics', count(*) FROM {result product_metrics}
UNION ALL SELECT 'metric', 'monthly_sales', count(*) FROM {result monthly_sales}
