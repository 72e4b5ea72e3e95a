WITH stated AS (
    SELECT order_id, true AS listed, {decimal total_amount} AS total FROM parsed_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, total DESC NULLS LAST) = 1
), summed AS (
    SELECT order_id, count(*) AS n, count({decimal total_price}) AS valued, sum({decimal total_price}) AS of_lines
    FROM parsed_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
    CASE WHEN listed IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
        WHEN total IS NULL OR valued < n THEN 'incomplete'
        WHEN abs(total - of_lines) > 0.005 THEN 'mismatch' END AS finding,
    total::DOUBLE AS stated_total, of_lines::DOUBLE AS lines_total, coalesce(n, 0) AS line_count,
    (total - of_lines)::DOUBLE AS difference
FROM stated FULL JOIN summed USING (order_id)
WHERE finding IS NOT NULL
