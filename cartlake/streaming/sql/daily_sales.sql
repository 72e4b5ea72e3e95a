SELECT order_date::DATE AS sales_day,
    count(*) FILTER (NOT late) AS on_time_rows,
    {finite_sum CASE WHEN NOT late THEN total_amount END} AS on_time_revenue,
    count(*) FILTER (late) AS late_rows,
    {finite_sum CASE WHEN late THEN total_amount END} AS late_revenue
FROM (SELECT *, landed_at > order_date + INTERVAL 24 HOURS AS late FROM parsed_orders)
WHERE order_date IS NOT NULL GROUP BY 1
