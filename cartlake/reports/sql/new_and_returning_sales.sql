WITH dated AS (
    SELECT *, {month order_date} AS sales_month FROM parsed_orders WHERE order_date IS NOT NULL
), active AS (
    SELECT DISTINCT customer_id AS buyer, sales_month AS active_month FROM dated
), kinds AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'anonymous'
        WHEN NOT EXISTS (FROM active WHERE buyer = customer_id AND active_month < sales_month) THEN 'new'
        WHEN EXISTS (FROM active WHERE buyer = customer_id AND active_month = sales_month - INTERVAL 1 MONTH)
            THEN 'retained'
        ELSE 'reactivated' END AS customer_kind
    FROM dated
)
SELECT sales_month, customer_kind, count(DISTINCT customer_id) AS customers, count(order_id) AS order_count,
    {finite_sum total_amount} AS revenue
FROM kinds GROUP BY sales_month, customer_kind
