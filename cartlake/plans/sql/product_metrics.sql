SELECT totals.*, product_name, category, price
FROM {result product_sales_totals} AS totals JOIN parsed_products USING (product_id)
