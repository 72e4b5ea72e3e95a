SELECT customer_id, (DATE '2025-01-01' - max(order_date)::DATE)::INT AS recency_days, count(*) AS frequency,
    {finite_sum total_amount} AS spend
FROM parsed_orders
WHERE customer_id IS NOT NULL AND order_date < '2025-01-01' AND isfinite(total_amount) AND total_amount > 0
GROUP BY customer_id
