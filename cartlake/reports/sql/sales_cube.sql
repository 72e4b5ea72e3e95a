SELECT grouping(order_year, price_category, age_group)::INT AS rolled_up, order_year, price_category, age_group,
    count(*) AS line_count, {finite_sum total_price} AS revenue, count(DISTINCT customer_id) AS buyers
FROM (
    SELECT *, year(order_date)::INT AS order_year, {price_category list_price} AS price_category
    FROM {result order_line_facts}
)
GROUP BY CUBE (order_year, price_category, age_group) HAVING count(*) > 0
