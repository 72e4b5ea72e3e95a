WITH amounts (metric, amount, has_key, listings) AS (
    SELECT 'customer_metrics', total_amount, customer_id IS NOT NULL,
        (SELECT count(*) FROM raw_customers c WHERE c.customer_id = o.customer_id)
    FROM parsed_orders o
    UNION ALL
    SELECT 'product_metrics', total_price, product_id IS NOT NULL,
        (SELECT count(*) FROM raw_products p WHERE p.product_id = l.product_id)
    FROM parsed_lines l
    UNION ALL
    SELECT 'monthly_sales', total_amount, order_date IS NOT NULL, (order_date IS NOT NULL)::INT FROM parsed_orders
)
SELECT metric, {finite_sum amount} AS source_total,
    {finite_sum CASE WHEN NOT has_key THEN amount END} AS null_key_amount,
    {finite_sum CASE WHEN has_key AND listings = 0 THEN amount END} AS orphan_amount,
    {finite_sum CASE WHEN listings > 1 THEN amount * (listings - 1) END} AS repeated_amount,
    {finite_sum amount * listings} AS metric_total
FROM amounts GROUP BY metric
