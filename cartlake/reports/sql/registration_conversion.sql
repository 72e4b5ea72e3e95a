WITH waits AS (
    SELECT {month registration_date} AS registration_month, min(order_date)::DATE - registration_date::DATE AS wait
    FROM one_customer LEFT JOIN parsed_orders USING (customer_id)
    WHERE registration_date IS NOT NULL GROUP BY customer_id, registration_date
)
SELECT registration_month, count(*) AS registered, count(*) FILTER (wait < 0) AS ordered_before,
    count(*) FILTER (wait BETWEEN 0 AND 7) AS within_7_days, count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30_days,
    count(*) FILTER (wait >= 0) AS converted, median(wait) FILTER (wait >= 0) AS median_wait_days
FROM waits GROUP BY registration_month
