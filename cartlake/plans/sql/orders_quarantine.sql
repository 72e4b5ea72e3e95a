SELECT *,
    CASE WHEN {text order_date} IS NOT NULL AND {time order_date} IS NULL THEN 'bad_date'
        WHEN order_id IS NULL THEN 'no_order_id' ELSE 'accepted' END AS verdict,
    {text total_amount} IS NOT NULL AND {number total_amount} IS NULL AS amount_lost,
    customer_id IS NOT NULL
        AND NOT EXISTS (FROM raw_customers c WHERE c.customer_id = o.customer_id) AS unknown_customer
FROM incoming_orders o
