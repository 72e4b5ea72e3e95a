WITH earners AS (
    SELECT product_id, sum({decimal total_price}) AS earned
    FROM parsed_lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING earned > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(earned) OVER best_first AS cumulative,
        sum(earned) OVER () AS total
    FROM earners WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, sales_rank, cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (cumulative - earned) < 80 * total THEN 'A'
        WHEN 100 * (cumulative - earned) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
