SELECT product_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY product_id
QUALIFY estimated_lines * 1000 >= total_lines
