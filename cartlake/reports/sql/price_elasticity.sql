WITH used AS (
    SELECT category, product_id, quantity, unit_price FROM parsed_lines JOIN one_product USING (product_id)
    WHERE category IS NOT NULL AND isfinite(quantity) AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
), centred AS (
    SELECT category, product_id, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y, unit_price > min(unit_price) OVER product AS varies
    FROM used WINDOW product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
