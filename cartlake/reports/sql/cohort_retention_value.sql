WITH used AS (
    SELECT customer_id, total_amount, {month order_date} AS sales_month,
        min({month order_date}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM parsed_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY cohort_month
), grid AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(sales_month) FROM used), INTERVAL 1 MONTH))::DATE
        AS sales_month
    FROM cohorts
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, sales_month)::INT AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, {finite_sum total_amount} AS revenue
    FROM grid LEFT JOIN used USING (cohort_month, sales_month) GROUP BY 1, 2, 3
)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention, revenue,
    (sum({decimal revenue}) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
        AS value_per_customer
FROM cells
