SELECT order_id, order_date AS raw_order_date, month({time order_date})::INT AS order_month,
    year({time order_date})::INT AS order_year
FROM raw_orders
