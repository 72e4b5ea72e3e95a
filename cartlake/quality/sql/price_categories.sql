SELECT *, {price_category price} AS price_category
FROM (SELECT product_id, price AS raw_price, {number price} AS price FROM raw_products)
