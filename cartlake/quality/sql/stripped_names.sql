SELECT product_id, product_name AS raw_product_name, {strip {text product_name}} AS product_name FROM raw_products
