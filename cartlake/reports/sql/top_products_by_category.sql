WITH sales AS (
    SELECT {month order_date} AS sales_month, category, product_id, {finite_sum quantity} AS units,
        {finite_sum total_price} AS revenue
    FROM parsed_lines JOIN one_order USING (order_id) JOIN one_product USING (product_id)
    WHERE category IS NOT NULL AND order_date IS NOT NULL AND isfinite(quantity) AND isfinite(unit_price)
    GROUP BY 1, 2, 3
)
SELECT sales_month, category,
    (row_number() OVER (PARTITION BY sales_month, category ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    product_id, units, revenue
FROM sales QUALIFY sales_rank <= 10
