SELECT order_id, quantity AS raw_quantity, unit_price AS raw_unit_price,
    nullif({number quantity} * {number unit_price}, 'NaN'::DOUBLE) AS total_price
FROM raw_order_items
