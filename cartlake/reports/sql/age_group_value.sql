WITH buyers AS (
    SELECT customer_id, {finite_sum total_amount} AS spent
    FROM parsed_orders WHERE isfinite(total_amount) GROUP BY customer_id
)
SELECT age_group, count(*) AS customers, count(spent) AS buyers, {finite_sum spent} AS total_spent,
    {finite_sum spent} / nullif(count(spent), 0) AS mean_value,
    quantile_cont(spent, 0.5) AS median_value, quantile_cont(spent, 0.9) AS p90_value
FROM one_customer LEFT JOIN buyers USING (customer_id) GROUP BY age_group
