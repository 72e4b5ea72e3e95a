WITH moments AS (
    SELECT * FROM parsed_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, landed_at
        ORDER BY email DESC NULLS LAST, date_of_birth DESC NULLS LAST, city DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM moments
    WINDOW account AS (PARTITION BY customer_id ORDER BY landed_at)
    QUALIFY row_number() OVER account = 1 OR email IS DISTINCT FROM lag(email) OVER account
        OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER account
        OR city IS DISTINCT FROM lag(city) OVER account
)
SELECT customer_id, (row_number() OVER versions)::INT AS version_no, email, date_of_birth, city,
    landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY landed_at)
