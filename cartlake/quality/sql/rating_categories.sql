SELECT *, CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating >= 3.5 THEN 'Good'
    WHEN rating >= 2.5 THEN 'Average' ELSE 'Poor' END AS rating_category
FROM (SELECT review_id, rating AS raw_rating, {number rating} AS rating FROM raw_reviews)
