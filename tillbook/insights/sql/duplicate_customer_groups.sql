WITH RECURSIVE accounts AS (
    SELECT
        customer_id,
        age,
        nullif(
            lower(regexp_replace(
                COLUMNS(['email', 'customer_name', 'city']),
                '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
            )),
            ''
        )
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM accounts AS a JOIN accounts AS b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts AS a JOIN accounts AS b USING (customer_name, city, age)
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
