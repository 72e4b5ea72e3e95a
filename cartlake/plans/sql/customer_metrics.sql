SELECT totals.*, age_group
FROM {result customer_order_totals} AS totals JOIN parsed_customers USING (customer_id)
