SELECT * EXCLUDE (is_new) FROM all_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC, order_date DESC NULLS LAST, total_amount DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST
) = 1
