WITH used AS (
    SELECT category, month(order_date)::INT AS month_of_year, total_price
    FROM parsed_lines JOIN one_order USING (order_id) JOIN one_product USING (product_id)
    WHERE category IS NOT NULL AND order_date IS NOT NULL AND isfinite(total_price)
), grid AS (
    SELECT category, {finite_sum total_price} AS whole_year, unnest(range(1, 13))::INT AS month_of_year
    FROM used GROUP BY category
)
SELECT category, month_of_year, count(total_price) AS line_count, {finite_sum total_price} AS revenue,
    CASE WHEN whole_year > 0 THEN 12 * {finite_sum total_price} / whole_year END AS seasonal_index
FROM grid LEFT JOIN used USING (category, month_of_year) GROUP BY category, month_of_year, whole_year
