SELECT *, {cents unrounded} AS rounded
FROM (
    SELECT customer_id, {sum total_amount} / nullif(count(total_amount), 0) AS unrounded
    FROM parsed_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
