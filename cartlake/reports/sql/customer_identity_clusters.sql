WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT customer_id, email AS contact FROM parsed_customers WHERE contains(email, '@')
        UNION
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM parsed_customers
    )
    WHERE customer_id IS NOT NULL AND contact <> ''
    QUALIFY count(*) OVER (PARTITION BY contact) <= 5
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM uses a JOIN uses b USING (contact)
), reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM one_customer
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON member = one
), spend AS (
    SELECT customer_id AS member, {finite_sum total_amount} AS spent FROM parsed_orders GROUP BY customer_id
)
SELECT customer_id, min(member) AS person_id, count(*) AS accounts, {finite_sum spent} AS person_spent
FROM reachable LEFT JOIN spend USING (member) GROUP BY customer_id
