WITH rated AS (
    SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS on_scale FROM parsed_reviews
), sales AS (
    SELECT product_id, {finite_sum total_price} AS earned FROM parsed_lines GROUP BY product_id
)
SELECT product_id, coalesce(earned, 0) AS revenue, count(rating_category) AS review_count,
    count(*) FILTER (rating_category = 'Excellent') AS excellent_count,
    count(*) FILTER (rating_category = 'Good') AS good_count,
    count(*) FILTER (rating_category = 'Average') AS average_count,
    count(*) FILTER (rating_category = 'Poor') AS poor_count,
    count(on_scale) AS rated_count, {finite_sum on_scale} / nullif(count(on_scale), 0) AS mean_rating,
    ({finite_sum on_scale} + 10 * (SELECT {finite_sum on_scale} / nullif(count(on_scale), 0) FROM rated))
        / (count(on_scale) + 10) AS adjusted_rating
FROM one_product LEFT JOIN sales USING (product_id) LEFT JOIN rated USING (product_id)
GROUP BY product_id, earned
