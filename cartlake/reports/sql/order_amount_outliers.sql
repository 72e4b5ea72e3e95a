WITH used AS (
    SELECT order_id, customer_id, total_amount, {decimal total_amount} AS amount
    FROM parsed_orders WHERE customer_id IS NOT NULL AND isfinite(total_amount)
), centres AS (
    SELECT customer_id, median(amount) AS centre FROM used GROUP BY customer_id HAVING count(*) >= 5
), spreads AS (
    SELECT customer_id, centre, median(abs(amount - centre)) AS spread
    FROM used JOIN centres USING (customer_id) GROUP BY customer_id, centre
)
SELECT order_id, customer_id, total_amount, centre::DOUBLE AS median_amount, spread::DOUBLE AS deviation
FROM used JOIN spreads USING (customer_id)
WHERE spread > 0 AND abs(amount - centre) > 20 * spread
