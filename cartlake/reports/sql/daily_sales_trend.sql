WITH calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS sales_day
    FROM parsed_orders
), totals AS (
    SELECT sales_day, count(order_id) AS order_count, {finite_sum total_amount} AS revenue
    FROM calendar LEFT JOIN parsed_orders ON sales_day = order_date::DATE GROUP BY sales_day
), active AS (
    SELECT order_date::DATE + later::INT AS sales_day, count(DISTINCT customer_id) AS customers
    FROM (SELECT customer_id, order_date, unnest(range(28)) AS later FROM parsed_orders) GROUP BY 1
)
SELECT totals.*, (sum({decimal revenue}) OVER recent)::DOUBLE / count(*) OVER recent AS revenue_7d_mean,
    coalesce(customers, 0) AS customers_28d
FROM totals LEFT JOIN active USING (sales_day)
WINDOW recent AS (ORDER BY sales_day ROWS 6 PRECEDING)
