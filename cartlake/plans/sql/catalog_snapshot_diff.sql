WITH listings AS (
    SELECT is_new, product_id, min(product_name) AS name, min(category) AS category, min(price) AS price
    FROM catalogues WHERE product_id IS NOT NULL GROUP BY is_new, product_id
)
SELECT product_id,
    CASE WHEN a.is_new IS NULL THEN 'added' WHEN b.is_new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.name AS old_name, b.name AS new_name, a.category AS old_category, b.category AS new_category,
    a.price AS old_price, b.price AS new_price
FROM (FROM listings WHERE NOT is_new) a FULL JOIN (FROM listings WHERE is_new) b USING (product_id)
WHERE a.is_new IS NULL OR b.is_new IS NULL OR a.name IS DISTINCT FROM b.name
    OR a.category IS DISTINCT FROM b.category OR a.price IS DISTINCT FROM b.price
