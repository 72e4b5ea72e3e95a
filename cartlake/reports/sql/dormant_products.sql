WITH sales AS (
    SELECT product_id, max(order_date) AS last_sale
    FROM parsed_lines JOIN one_order USING (order_id)
    WHERE quantity > 0 AND order_date < '2025-01-01' GROUP BY product_id
)
SELECT product_id, category, last_sale, (DATE '2025-01-01' - last_sale::DATE)::INT AS idle_days
FROM one_product LEFT JOIN sales USING (product_id)
WHERE last_sale IS NULL OR idle_days > 180
