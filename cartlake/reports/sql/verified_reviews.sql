WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM parsed_reviews
), bought AS (
    SELECT customer_id AS buyer, product_id AS item, order_id, order_date
    FROM parsed_lines JOIN one_order USING (order_id) WHERE quantity > 0
)
SELECT review_id, product_id, customer_id, review_date, order_id IS NOT NULL AS verified, order_id, order_date
FROM numbered LEFT JOIN bought ON buyer = customer_id AND item = product_id AND order_date <= review_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY order_date DESC, order_id DESC) = 1
